-- uses: owning_records
WITH waiting AS (
    SELECT make_code, serial_number, to_dealer_code AS dealer_code, to_dcn AS dcn
    FROM transfer_requests WHERE request_state = 'PENDING'
), pending AS (FROM ownership_records WHERE status = 'PENDING')
SELECT make_code, serial_number, 'MULTIPLE_OWNERS' AS breach, count(DISTINCT ccid) AS offender_count
FROM owning_records GROUP BY ALL HAVING offender_count > 1
UNION ALL
SELECT make_code, serial_number, 'MULTIPLE_OPEN_REQUESTS', count(*)
FROM waiting GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT make_code, serial_number, 'REQUEST_WITHOUT_RECORD', count(*)
FROM waiting ANTI JOIN pending USING (make_code, serial_number, dealer_code, dcn) GROUP BY ALL
UNION ALL
SELECT make_code, serial_number, 'PENDING_WITHOUT_REQUEST', count(*)
FROM pending ANTI JOIN waiting USING (make_code, serial_number, dealer_code, dcn) GROUP BY ALL
UNION ALL
SELECT make_code, serial_number, 'REQUEST_WITHOUT_OWNER', count(*)
FROM waiting ANTI JOIN owning_records USING (make_code, serial_number) GROUP BY ALL
UNION ALL
SELECT make_code, serial_number, 'DUPLICATE_KEY', count(*)
FROM (SELECT make_code, serial_number, dealer_code, dcn FROM ownership_records
      GROUP BY ALL HAVING count(*) > 1)
GROUP BY ALL
