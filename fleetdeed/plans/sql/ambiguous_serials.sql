-- uses: live_records
SELECT lower(serial_number) AS serial_key,
       count(DISTINCT (make_code, serial_number)) AS asset_count,
       string_agg(DISTINCT make_code, ',' ORDER BY make_code) AS make_codes,
       asset_count > count(DISTINCT make_code) AS has_case_twins,
       count(DISTINCT ccid) FILTER (status = 'ACTIVE' AND ownership_type = 'OWNED') AS owner_count
FROM live_records GROUP BY 1 HAVING asset_count > 1
