-- uses: live_records
SELECT r.make_code, r.serial_number, r.dealer_code, r.dcn, problem
FROM live_records r
LEFT JOIN assets a ON a.make_code = r.make_code AND a.serial_number = r.serial_number
LEFT JOIN makes m ON m.make_code = r.make_code
LEFT JOIN dealers d ON d.dealer_code = r.dealer_code
LEFT JOIN dealer_customers c ON c.dealer_code = r.dealer_code AND c.dcn = r.dcn,
     LATERAL (VALUES ('NO_ASSET', a.make_code IS NULL), ('NO_MAKE', m.make_code IS NULL),
                     ('NO_DEALER', d.dealer_code IS NULL), ('NO_ACCOUNT', c.dcn IS NULL),
                     ('CLOSED_ACCOUNT', NOT c.is_active),
                     ('CUSTOMER_MISMATCH', c.dcn IS NOT NULL AND c.ccid IS DISTINCT FROM r.ccid)
     ) problems(problem, applies)
WHERE applies
