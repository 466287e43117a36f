-- uses: owning_records
WITH sides AS (
    SELECT transfer_id, 'SENT' AS side, to_dealer_code AS dealer_code FROM transfer_requests
    UNION
    SELECT transfer_id, 'RECEIVED', dealer_code
    FROM transfer_requests JOIN owning_records USING (make_code, serial_number)
    WHERE request_state = 'PENDING'
)
SELECT transfer_id, make_code, serial_number, side, s.dealer_code, to_dealer_code,
       if(s.dealer_code = to_dealer_code, to_dcn, NULL) AS to_dcn, dcn_name AS claimant_name,
       (DATE '2025-01-01' - make_timestamp(epoch_us(opened_at))::DATE)::INT AS days_open
FROM transfer_requests JOIN sides s USING (transfer_id)
LEFT JOIN dealer_customers c ON c.dealer_code = to_dealer_code AND c.dcn = to_dcn
WHERE request_state = 'PENDING'
