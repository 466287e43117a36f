-- uses: report_records
SELECT * REPLACE (if(dealer_code = 'D000', dcn, '') AS dcn)
FROM report_records WHERE lower(serial_number) = 'yyy00001'
