SELECT '' AS serial_number, '' AS make_code, '' AS make_name, '' AS model, '' AS model_year,
       '' AS asset_name, '' AS dealer_code, '' AS dealer_name, '' AS dcn, '' AS dcn_name,
       '' AS ccid, '' AS ccid_name, '' AS ownership_type, '' AS status
