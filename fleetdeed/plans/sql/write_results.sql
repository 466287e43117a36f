-- uses: key_lookups
SELECT output_name, list_id, count(*) AS row_count, count(*) FILTER (note <> '') AS noted_rows,
       sum(length(concat(query_key, serial_number, make_code, make_name, model, model_year,
                         asset_name, dealer_code, dealer_name, dcn, dcn_name, ccid, ccid_name,
                         ownership_type, status, note)))::BIGINT AS total_chars
FROM key_lookups
JOIN (VALUES ('serial', 'Asset Lookup Results'), ('serial', 'Asset Lookup Results 2'),
             ('dcn', 'DCN Lookup Results')) outputs(key_kind, output_name) USING (key_kind)
GROUP BY ALL
