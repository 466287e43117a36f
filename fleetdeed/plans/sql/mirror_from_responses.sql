-- uses: flatten_records
SELECT r.* EXCLUDE (reply_id, position), min(ts) OVER record AS first_seen,
       max(ts) OVER record AS last_seen, count(*) OVER record AS sighting_count
FROM flatten_records r JOIN (SELECT DISTINCT reply_id, ts FROM responses) USING (reply_id)
WHERE '' NOT IN (make_code, serial_number, dealer_code, dcn)
WINDOW record AS (PARTITION BY make_code, serial_number, dealer_code, dcn)
QUALIFY row_number() OVER (record ORDER BY ts DESC, reply_id DESC, position DESC) = 1
