-- uses: parsed_replies
WITH members AS (
    SELECT *,
           [if(json_type(node) = 'VARCHAR', json_extract_string(node, '$'), NULL) FOR node
            IN json_extract(doc, ['$.error.code', '$.error.description', '$.data.status'])] AS said,
           concat(said[1] || ' ', said[2]) AS stated,
           if(trim(stated, ' ') = '', left(coalesce(body, ''), 200), stated) AS detail
    FROM parsed_replies
)
SELECT reply_id,
       CASE WHEN status_code IS NULL
                THEN concat(if(route = 'search', '', 'FAILED: '), transport_error)
            WHEN route = 'search'
                THEN if(status_code = 200, NULL, concat('API ', status_code, ': ', detail[:300]))
            WHEN status_code IN (200, if(route = 'ownership', 201, 204))
                THEN concat('OK (', status_code, ')', ' - ' || nullif(said[3], ''))
            ELSE concat('FAILED ', status_code, ': ', detail)
       END AS message
FROM members
