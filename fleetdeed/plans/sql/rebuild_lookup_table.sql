-- uses: report_records
SELECT dealer_code, dealer_name, count(*) AS live_records,
       count(DISTINCT (make_code, serial_number)) AS machines, count(DISTINCT dcn) AS accounts
FROM report_records
GROUP BY ALL
