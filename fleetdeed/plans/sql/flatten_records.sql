-- uses: parsed_replies
WITH elements AS (
    SELECT reply_id, generate_subscripts(records, 1)::INT AS position, unnest(records) AS r
    FROM (SELECT reply_id, json_extract(json_extract(doc, records_at), '$[*]') AS records
          FROM parsed_replies WHERE route = 'search' AND status_code = 200)
), nodes AS (
    SELECT reply_id, position,
           json_extract(r, '$.metadata.serialNumber') AS serial_number,
           json_extract(r, '$.metadata.makeInfo.code') AS make_code,
           json_extract(r, '$.metadata.makeInfo.name') AS make_name,
           json_extract(r, '$.metadata.model') AS model,
           json_extract(r, '$.metadata.modelYear') AS model_year,
           json_extract(r, '$.metadata.assetName') AS asset_name,
           json_extract(link, '$.dealerCode') AS dealer_code,
           json_extract(link, '$.dealerName') AS dealer_name,
           json_extract(link, '$.dcn') AS dcn,
           json_extract(link, '$.dcnName') AS dcn_name,
           json_extract(r, '$.ownership.ccid') AS ccid,
           json_extract(r, '$.ownership.ccidName') AS ccid_name,
           json_extract(link, '$.dcnOwnershipType.code') AS ownership_type,
           json_extract(link, '$.dcnRelationStatus.code') AS status
    FROM (SELECT *, json_extract(r, '$.ownership.dealerAssociation') AS link FROM elements)
)
SELECT reply_id, position,
       if(json_type(COLUMNS(* EXCLUDE (reply_id, position))) NOT IN ('OBJECT', 'ARRAY', 'NULL'),
          json_extract_string(COLUMNS(* EXCLUDE (reply_id, position)), '$'), '')
FROM nodes
