-- uses: valid_upserts
SELECT seq,
       concat_ws(',', if(ownership_type IS NULL, 'ownership_type', NULL),
                 if(model IS NULL, 'model', NULL),
                 if(model_year IS NULL, 'model_year', NULL)) AS missing_fields,
       bool_or(is_full) OVER (PARTITION BY make_code, serial_number, dealer_code, dcn ORDER BY seq)
           AS preceded_by_full_add
FROM valid_upserts ANTI JOIN ownership_records USING (make_code, serial_number, dealer_code, dcn)
QUALIFY NOT is_full
