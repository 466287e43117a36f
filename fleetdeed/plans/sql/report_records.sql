-- The report columns of each live record, before any customer number is withheld.
-- uses: live_records
SELECT r.serial_number, r.make_code, coalesce(m.make_name, '') AS make_name,
       coalesce(a.model, '') AS model, coalesce(a.model_year, '') AS model_year,
       coalesce(nullif(r.custom_asset_name, ''), r.base_asset_name, '') AS asset_name,
       r.dealer_code, coalesce(d.dealer_name, '') AS dealer_name,
       r.dcn, coalesce(c.dcn_name, '') AS dcn_name,
       r.ccid, coalesce(c.ccid_name, '') AS ccid_name, r.ownership_type, r.status
FROM live_records r
LEFT JOIN assets a ON a.make_code = r.make_code AND a.serial_number = r.serial_number
LEFT JOIN makes m ON m.make_code = r.make_code
LEFT JOIN dealers d ON d.dealer_code = r.dealer_code
LEFT JOIN dealer_customers c ON c.dealer_code = r.dealer_code AND c.dcn = r.dcn
