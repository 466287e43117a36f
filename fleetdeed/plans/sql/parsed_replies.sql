-- Each reply once, with its body as JSON where it is JSON, and the path of its record array.
SELECT *,
       CASE WHEN json_type(doc, '$.data.ownershipRecords') = 'ARRAY' THEN '$.data.ownershipRecords'
            WHEN json_type(doc, '$.ownershipRecords') = 'ARRAY' THEN '$.ownershipRecords'
       END AS records_at
FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS doc FROM responses)
