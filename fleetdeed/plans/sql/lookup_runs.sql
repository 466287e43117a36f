-- uses: read_responses, flatten_records, response_messages, blank_record
WITH runs AS (
    SELECT call_id, run_no, reply_id, coalesce(serial_number, dcn) AS query_key,
           CASE WHEN record_count > 0 THEN 'found' WHEN record_count = 0 THEN 'empty'
                ELSE 'failed' END AS outcome,
           CASE WHEN record_count > 0 THEN ''
                WHEN record_count = 0
                    THEN if(serial_number IS NULL, 'NO ACTIVE RECORDS', 'NOT IN REGISTRY')
                WHEN status_code = 200 THEN 'LOOKUP FAILED: unexpected response'
                ELSE 'LOOKUP FAILED: ' || message END AS note
    FROM responses JOIN response_messages USING (reply_id) LEFT JOIN read_responses USING (reply_id)
    WHERE route = 'search'
    QUALIFY row_number() OVER (PARTITION BY call_id, run_no ORDER BY reply_id DESC) = 1
)
SELECT call_id, position, run_no, query_key, outcome, r.* EXCLUDE (reply_id, position), note
FROM runs JOIN flatten_records r USING (reply_id)
UNION ALL
SELECT call_id, 0, run_no, query_key, outcome, b.*, note FROM runs, blank_record b
WHERE outcome <> 'found'
