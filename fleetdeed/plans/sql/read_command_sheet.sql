-- uses: sheet_headers
WITH places AS (
    SELECT sheet_id, serial_at,
           coalesce(list_position(h, 'makecode'), list_position(h, 'make')) AS make_at,
           coalesce(list_position(h, 'dealermakecode'), list_position(h, 'dealermake')) AS short_at,
           list_position(h, 'dcn') AS dcn_at,
           coalesce(list_position(h, 'ownershiptype'), list_position(h, 'ownershiptypecode'),
                    list_position(h, 'type')) AS type_at,
           list_position(h, 'model') AS model_at,
           coalesce(list_position(h, 'modelyear'), list_position(h, 'year')) AS year_at,
           coalesce(list_position(h, 'productfamilycode'), list_position(h, 'pfcode')) AS code_at,
           coalesce(list_position(h, 'productfamilyname'), list_position(h, 'pfname')) AS family_at,
           coalesce(list_position(h, 'baseassetname'), list_position(h, 'basename')) AS base_at,
           coalesce(list_position(h, 'customassetname'), list_position(h, 'customname')) AS own_at
    FROM sheet_headers
)
SELECT sheet_id, row_no, dealer_code, CLEANED(cells[serial_at]) AS serial_number,
       TRIMMED(cells[make_at]) AS make_code, TRIMMED(cells[short_at]) AS dealer_make_code,
       CLEANED(cells[dcn_at]) AS dcn, lower(TRIMMED(cells[type_at])) AS ownership_type,
       TRIMMED(cells[model_at]) AS model, TRIMMED(cells[year_at]) AS model_year,
       TRIMMED(cells[code_at]) AS product_family_code,
       TRIMMED(cells[family_at]) AS product_family_name,
       TRIMMED(cells[base_at]) AS base_asset_name, TRIMMED(cells[own_at]) AS custom_asset_name
FROM sheet_rows JOIN places USING (sheet_id)
WHERE row_no > 1 AND serial_number IS NOT NULL
