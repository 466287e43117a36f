-- uses: checked_commands
SELECT seq, if(skipped_for IS NULL, 'FAILED', 'SKIPPED') AS outcome,
       if(skipped_for IS NULL, 403, NULL) AS status_code,
       coalesce(skipped_for, 'writes_disabled') AS error_code
FROM checked_commands
