-- uses: report_records
SELECT * FROM report_records WHERE dealer_code = 'D000' AND lower(dcn) = 'nat0001'
