-- uses: tidy_commands
SELECT dealer_code, dcn,
       CASE WHEN is_active IS NULL THEN 'UNKNOWN' WHEN NOT is_active THEN 'INACTIVE'
            WHEN ccid IS NULL THEN 'NO_CUSTOMER' END AS problem,
       count(*) AS command_count, count(DISTINCT serial_number) AS serial_count,
       min(seq) AS first_seq
FROM tidy_commands LEFT JOIN dealer_customers USING (dealer_code, dcn)
WHERE op = 'UPSERT' AND dcn IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL
