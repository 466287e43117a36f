-- uses: valid_upserts, owning_records
WITH rivals AS (
    SELECT seq, count(*) AS n,
           string_agg(DISTINCT o.dealer_code, ',' ORDER BY o.dealer_code)
               FILTER (o.dealer_code <> c.dealer_code) AS elsewhere
    FROM valid_upserts c JOIN owning_records o USING (make_code, serial_number)
    WHERE o.ccid <> c.ccid AND (o.dealer_code, o.dcn) <> (c.dealer_code, c.dcn)
    GROUP BY seq
), waiting AS (
    SELECT DISTINCT make_code, serial_number, true AS is_open FROM transfer_requests
    WHERE request_state = 'PENDING'
)
SELECT seq,
       CASE WHEN t.status IS NULL THEN 'INSERT' WHEN t.status = 'EXPIRED' THEN 'REACTIVATE'
            ELSE 'PATCH' END AS change_kind,
       CASE WHEN t.status IS NULL AND NOT is_full THEN 'INCOMPLETE'
            WHEN is_open AND t.status = 'PENDING' THEN 'BLOCKED'
            WHEN coalesce(c.ownership_type, t.ownership_type) <> 'OWNED' THEN 'COEXISTS'
            WHEN is_open AND (t.status = 'ACTIVE' AND t.ownership_type = 'OWNED') IS NOT TRUE
                THEN 'BLOCKED'
            WHEN n IS NULL THEN 'UNCONTESTED'
            WHEN elsewhere IS NULL THEN 'SAME_DEALER' ELSE 'CROSS_DEALER' END AS effect,
       if(effect LIKE '%DEALER', n, 0)::INT AS rival_count,
       if(effect = 'CROSS_DEALER', elsewhere, '') AS notified_dealers
FROM valid_upserts c
LEFT JOIN ownership_records t USING (make_code, serial_number, dealer_code, dcn)
LEFT JOIN waiting USING (make_code, serial_number)
LEFT JOIN rivals USING (seq)
