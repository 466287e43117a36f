-- uses: owning_records
SELECT make_code, serial_number, ccid,
       (count(*) OVER (PARTITION BY make_code, serial_number))::INT AS owner_count,
       string_agg(DISTINCT dealer_code, ',' ORDER BY dealer_code) AS dealer_codes,
       bool_or(has_subscription IS TRUE) AS has_subscription
FROM owning_records
GROUP BY make_code, serial_number, ccid
QUALIFY ccid = min(ccid) OVER (PARTITION BY make_code, serial_number)
