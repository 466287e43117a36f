-- uses: report_records, live_records
SELECT nullif(COLUMNS(* EXCLUDE (has_subscription)), ''), has_subscription
FROM (
    SELECT r.* REPLACE (if(r.dealer_code = 'D000', r.dcn, '') AS dcn),
           a.product_family_code, a.product_family_name, l.has_subscription
    FROM report_records r
    JOIN live_records l USING (make_code, serial_number, dealer_code, dcn)
    LEFT JOIN assets a ON a.make_code = r.make_code AND a.serial_number = r.serial_number
)
