-- uses: tidy_commands, checked_commands
SELECT seq, if(op = 'UPSERT', 'ownership', lower(op)) AS route, dealer_code,
       '{' || string_agg(concat(to_json(member), ':', to_json(content)), ',' ORDER BY place) || '}'
           AS body,
       string_agg(member, ',' ORDER BY place) AS member_names
FROM tidy_commands,
     LATERAL (VALUES
         (1, 'serial_number', serial_number, true),
         (2, 'dcn', dcn, op <> 'TRANSFER'),
         (3, 'make_code', make_code, true),
         (4, 'dealer_make_code', dealer_make_code, true),
         (5, 'ownership_type_code', lower(ownership_type), op = 'UPSERT'),
         (6, 'model', model, op = 'UPSERT'),
         (7, 'model_year', model_year, op = 'UPSERT'),
         (8, 'product_family_code', product_family_code, op = 'UPSERT'),
         (9, 'product_family_name', product_family_name, op = 'UPSERT'),
         (10, 'base_asset_name', base_asset_name, op = 'UPSERT'),
         (11, 'custom_asset_name', custom_asset_name, op = 'UPSERT'),
         (12, 'status', decision, op = 'TRANSFER'),
         (13, 'reason', reason, op = 'TRANSFER')
     ) members(place, member, content, sent)
WHERE sent AND content IS NOT NULL
      AND seq IN (SELECT seq FROM checked_commands WHERE skipped_for IS NULL)
GROUP BY seq, op, dealer_code
