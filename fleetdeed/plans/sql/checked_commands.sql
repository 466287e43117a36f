-- Each normalised command with its resolved make, its account's customer and its first fault.
-- uses: tidy_commands, resolve_make, validate_fields, entitlements
SELECT c.* REPLACE (r.make_code AS make_code), a.ccid,
       CASE WHEN op IS NULL OR op NOT IN ('UPSERT', 'EXPIRE', 'TRANSFER') THEN 'BAD_OP'
            WHEN serial_number IS NULL THEN 'SERIAL_REQUIRED'
            WHEN c.dcn IS NULL AND op <> 'TRANSFER' THEN '400.204'
            WHEN r.error_code IN ('400.202', 'MAKE_AMBIGUOUS') THEN r.error_code
            WHEN op = 'TRANSFER' AND coalesce(decision, '') NOT IN ('APPROVED', 'REJECTED')
                THEN 'BAD_DECISION'
            WHEN op = 'TRANSFER' AND decision = 'REJECTED' AND reason IS NULL THEN 'REASON_REQUIRED'
       END AS skipped_for,
       CASE WHEN e.principal IS NULL THEN '403.113'
            WHEN r.error_code IS NOT NULL THEN r.error_code
            WHEN op <> 'UPSERT' THEN NULL
            WHEN 'BAD_SERIAL' IN faults THEN 'BAD_SERIAL'
            WHEN 'BAD_TYPE' IN faults THEN 'BAD_TYPE'
            WHEN '400.216' IN faults THEN '400.216'
            WHEN 'TOO_LONG' IN faults THEN 'TOO_LONG'
            WHEN a.ccid IS NULL OR NOT a.is_active THEN '400.210'
       END AS failed_for
FROM tidy_commands c
JOIN resolve_make r USING (seq)
LEFT JOIN (SELECT seq, list(error_code) AS faults FROM validate_fields GROUP BY seq) USING (seq)
LEFT JOIN entitlements e ON e.dealer_code = c.dealer_code AND e.principal = c.principal
LEFT JOIN dealer_customers a ON a.dealer_code = c.dealer_code AND a.dcn = c.dcn
