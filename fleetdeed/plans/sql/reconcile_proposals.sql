-- uses: reconcile, ledger_positions, owning_records
WITH proposed AS (
    SELECT make_code, serial_number, dealer_code, dcn, verdict, ccid,
           if(verdict = 'REGISTRY_ONLY', 'EXPIRE', 'UPSERT') AS op,
           if(is_new OR 'ownership_type' IN fields, ownership_type, NULL) AS ownership_type,
           if(is_new OR 'model' IN fields, model, NULL) AS model,
           if(is_new OR 'model_year' IN fields, model_year, NULL) AS model_year
    FROM (SELECT *, verdict = 'LEDGER_ONLY' AS is_new, split(differing_fields, ',') AS fields
          FROM reconcile WHERE verdict <> 'MATCH')
    LEFT JOIN ledger_positions USING (make_code, serial_number, dealer_code, dcn)
    LEFT JOIN dealer_customers USING (dealer_code, dcn)
)
SELECT * EXCLUDE (verdict, ccid),
       EXISTS (FROM owning_records o
               WHERE p.ownership_type = 'OWNED'
                     AND o.make_code = p.make_code AND o.serial_number = p.serial_number
                     AND (o.dealer_code, o.dcn) <> (p.dealer_code, p.dcn)
                     AND o.ccid IS DISTINCT FROM p.ccid) AS challenges_owner
FROM proposed p
WHERE verdict <> 'DIFFERS' OR coalesce(ownership_type, model, model_year) IS NOT NULL
