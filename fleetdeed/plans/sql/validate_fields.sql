-- uses: tidy_commands, resolve_make
SELECT seq, f.field_name, f.field_value, f.error_code
FROM tidy_commands c JOIN resolve_make r USING (seq) LEFT JOIN makes m ON m.make_code = r.make_code,
     LATERAL (VALUES
         ('serial_number', serial_number, 'BAD_SERIAL',
          CASE strict_serial
              WHEN true THEN regexp_full_match(serial_number, '[A-Za-z0-9]{3}[0-9]{5}')
              WHEN false THEN length(serial_number) BETWEEN 4 AND 50 END),
         ('ownership_type', ownership_type, 'BAD_TYPE',
          ownership_type IN ('OWNED', 'RENTAL', 'LEASED', 'SOLD', 'INVENTORY', 'UNKNOWN')),
         ('model_year', model_year, '400.216', regexp_full_match(model_year, '[0-9]{4}')),
         ('model', model, 'TOO_LONG', length(model) <= 65),
         ('product_family_code', product_family_code, 'TOO_LONG',
          length(product_family_code) <= 50),
         ('product_family_name', product_family_name, 'TOO_LONG',
          length(product_family_name) <= 50),
         ('base_asset_name', base_asset_name, 'TOO_LONG', length(base_asset_name) <= 60),
         ('custom_asset_name', custom_asset_name, 'TOO_LONG', length(custom_asset_name) <= 60)
     ) f(field_name, field_value, error_code, sound)
WHERE op = 'UPSERT' AND NOT sound
