-- uses: live_records
WITH asked AS (
    SELECT request_id, lower(CLEANED(serial_number)) AS serial_key, lower(CLEANED(dcn)) AS dcn_key,
           coalesce(serial_key, dcn_key) IS NOT NULL AS valid
    FROM search_requests
), matches AS (
    SELECT request_id, dealer_code FROM asked JOIN live_records ON lower(serial_number) = serial_key
    WHERE dcn_key IS NULL OR (dealer_code = 'D000' AND lower(dcn) = dcn_key)
    UNION ALL
    SELECT request_id, dealer_code FROM asked JOIN live_records ON lower(dcn) = dcn_key
    WHERE serial_key IS NULL AND dealer_code = 'D000'
)
SELECT request_id, if(valid, 200, 400) AS status_code,
       if(valid, count(dealer_code), NULL) AS record_count,
       if(valid, count(DISTINCT dealer_code), NULL) AS dealer_count,
       if(valid, count(*) FILTER (dealer_code <> 'D000'), NULL) AS withheld_count
FROM asked LEFT JOIN matches USING (request_id)
GROUP BY request_id, valid
