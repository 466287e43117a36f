-- uses: checked_commands
SELECT seq,
       CASE WHEN skipped_for IS NOT NULL THEN 'SKIPPED'
            WHEN failed_for IS NOT NULL THEN 'FAILED' ELSE 'VALID' END AS outcome,
       coalesce(skipped_for, failed_for) AS error_code
FROM checked_commands
