-- uses: checked_commands
SELECT *, ownership_type IS NOT NULL AND model IS NOT NULL AND model_year IS NOT NULL AS is_full
FROM checked_commands WHERE op = 'UPSERT' AND skipped_for IS NULL AND failed_for IS NULL
