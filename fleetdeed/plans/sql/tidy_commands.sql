-- The normalised commands, with null where a tracking id has to be generated.
SELECT DISTINCT seq, ts, upper(TRIMMED(op)) AS op, TRIMMED(principal) AS principal,
       coalesce(TRIMMED(party_number), 'D000') AS dealer_code,
       CLEANED(serial_number) AS serial_number, TRIMMED(make_code) AS make_code,
       TRIMMED(dealer_make_code) AS dealer_make_code, CLEANED(dcn) AS dcn,
       upper(TRIMMED(ownership_type)) AS ownership_type,
       TRIMMED(model) AS model, TRIMMED(model_year) AS model_year,
       TRIMMED(product_family_code) AS product_family_code,
       TRIMMED(product_family_name) AS product_family_name,
       TRIMMED(base_asset_name) AS base_asset_name, TRIMMED(custom_asset_name) AS custom_asset_name,
       upper(TRIMMED(decision)) AS decision, TRIMMED(reason) AS reason,
       TRIMMED(tracking_id) AS tracking_id
FROM commands
