-- uses: live_records
WITH asked AS (
    SELECT request_id, CLEANED(serial_number) AS serial, lower(CLEANED(dcn)) AS dcn_key,
           coalesce(nullif(party_number, ''), 'D000') AS viewer
    FROM search_requests WHERE serial IS NOT NULL
), lines AS (
    SELECT request_id,
           concat(chr(13), chr(10), ' - ', dealer_name, ' (', dealer_code, ')  ', ownership_type,
                  ' / ', status) AS line
    FROM asked JOIN live_records ON lower(serial_number) = lower(serial)
    LEFT JOIN dealers USING (dealer_code)
    WHERE dcn_key IS NULL OR (dealer_code = viewer AND lower(dcn) = dcn_key)
)
SELECT request_id, count(line) AS record_count,
       if(count(line) = 0, 'NOT IN REGISTRY - no ownership records for ' || serial,
          concat(count(line), ' record(s):', string_agg(line, '' ORDER BY line))) AS summary
FROM asked LEFT JOIN lines USING (request_id)
GROUP BY request_id, serial
