-- uses: parsed_replies
SELECT reply_id,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN records_at IS NULL THEN 'no_array'
            WHEN records_at LIKE '$.data%' THEN 'enveloped' ELSE 'bare' END AS shape,
       json_array_length(doc, records_at)::INT AS record_count
FROM parsed_replies WHERE route = 'search' AND status_code = 200
