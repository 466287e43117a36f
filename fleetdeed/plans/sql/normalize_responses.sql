-- uses: parsed_replies
SELECT reply_id, (status_code BETWEEN 200 AND 299) IS TRUE AS ok, status_code,
       coalesce(if(status_code IS NULL, NULL, reply_tracking_id), request_tracking_id)
           AS tracking_id,
       CASE WHEN NOT ok THEN NULL WHEN status_code = 204 OR coalesce(body, '') = '' THEN 'none'
            WHEN doc IS NULL THEN 'text' ELSE 'json' END AS data_kind,
       CASE WHEN ok THEN NULL WHEN status_code IS NULL THEN 'network_error'
            WHEN json_type(fault, '$.code') = 'VARCHAR' THEN json_extract_string(fault, '$.code')
       END AS error_code,
       CASE WHEN ok THEN NULL WHEN status_code IS NULL THEN transport_error
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN nullif(body, '')
            WHEN json_type(fault, '$.description') = 'VARCHAR'
                THEN json_extract_string(fault, '$.description')
       END AS error_description
FROM (SELECT *, json_extract(doc, if(json_type(doc, '$.error') = 'OBJECT', '$.error', '$')) AS fault
      FROM parsed_replies)
