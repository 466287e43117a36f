-- uses: ledger_positions, live_records
SELECT make_code, serial_number, dealer_code, dcn,
       coalesce(one_side, if(differing = '', 'MATCH', 'DIFFERS')) AS verdict,
       if(one_side IS NULL, differing, '') AS differing_fields
FROM (
    SELECT make_code, serial_number, dealer_code, dcn,
           CASE WHEN r.status IS NULL THEN 'LEDGER_ONLY'
                WHEN p.entry_id IS NULL THEN 'REGISTRY_ONLY' END AS one_side,
           concat_ws(',', [f[1] FOR f IN [['ownership_type', p.ownership_type, r.ownership_type],
                                          ['model', p.model, r.model],
                                          ['model_year', p.model_year, r.model_year]]
                           IF lower(TRIMMED(f[2])) IS DISTINCT FROM lower(TRIMMED(f[3]))
                          ].array_to_string(',')) AS differing
    FROM ledger_positions p
    FULL JOIN (
        FROM live_records LEFT JOIN assets USING (make_code, serial_number)
        WHERE dealer_code IN (SELECT dealer_code FROM dealer_ledger)
    ) r USING (make_code, serial_number, dealer_code, dcn)
)
