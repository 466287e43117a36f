SELECT * EXCLUDE (movement, booked_at)
FROM (
    SELECT TRIMMED(make_code) AS make_code, CLEANED(serial_number) AS serial_number, dealer_code,
           CLEANED(dcn) AS dcn, entry_id, upper(TRIMMED(ownership_type)) AS ownership_type,
           TRIMMED(model) AS model, TRIMMED(model_year) AS model_year,
           upper(TRIMMED(movement)) AS movement, booked_at
    FROM dealer_ledger
)
WHERE make_code IS NOT NULL AND serial_number IS NOT NULL AND dcn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY make_code, serial_number, dealer_code, dcn
                           ORDER BY booked_at DESC NULLS LAST, entry_id DESC) = 1
        AND movement IS DISTINCT FROM 'RETURN'
