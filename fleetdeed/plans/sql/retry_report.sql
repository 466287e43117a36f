-- uses: classify_failures
SELECT party_number, route, count(DISTINCT call_id) AS call_count, count(*) AS run_count,
       sum(len(kinds))::BIGINT AS attempt_count,
       count(*) FILTER (kinds[-1] = 'good' AND kinds[1] <> 'good') AS recovered_runs,
       count(*) FILTER (kinds[-1] = 'transient' AND len(kinds) >= 3) AS exhausted_runs,
       count(*) FILTER (kinds[-1] = 'permanent') AS refused_runs
FROM (
    SELECT party_number, route, call_id, run_no,
           list(CASE is_transient WHEN true THEN 'transient' WHEN false THEN 'permanent'
                ELSE 'good' END ORDER BY reply_id) AS kinds
    FROM (SELECT DISTINCT * FROM responses) LEFT JOIN classify_failures USING (reply_id, call_id)
    GROUP BY ALL
)
GROUP BY ALL
