SELECT party_number, count(*) AS attempt_count,
       count(*) FILTER (status_code = 429) AS throttled_count, max(recent) AS peak_load,
       min(recent) FILTER (status_code = 429) AS min_throttled_load,
       avg(recent) FILTER (status_code = 429) AS mean_throttled_load
FROM (
    SELECT *, count(*) OVER (PARTITION BY party_number ORDER BY epoch_us(ts)
                             RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS recent
    FROM (SELECT DISTINCT reply_id, party_number, ts, status_code FROM responses)
)
GROUP BY ALL
