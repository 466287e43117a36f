WITH active AS (FROM ownership_records WHERE status = 'ACTIVE'),
machines AS (SELECT DISTINCT ccid, make_code, serial_number FROM active),
main_makes AS (
    SELECT ccid, make_code AS main_make FROM machines GROUP BY ccid, make_code
    QUALIFY row_number() OVER (PARTITION BY ccid ORDER BY count(*) DESC, make_code) = 1
), years AS (
    SELECT ccid, avg(try_cast(model_year AS INT)) AS mean_model_year
    FROM machines JOIN assets USING (make_code, serial_number)
    WHERE regexp_full_match(model_year, '[0-9]{4}') AND model_year <> '0000'
    GROUP BY ccid
)
SELECT ccid, count(DISTINCT (make_code, serial_number)) AS asset_count,
       count(DISTINCT dealer_code) AS dealer_count,
       count(DISTINCT (make_code, serial_number)) FILTER (ownership_type = 'OWNED') AS owned_assets,
       count(DISTINCT (make_code, serial_number)) FILTER (ownership_type IN ('RENTAL', 'LEASED'))
           AS hired_assets,
       main_make, mean_model_year
FROM active JOIN main_makes USING (ccid) LEFT JOIN years USING (ccid)
GROUP BY ALL
