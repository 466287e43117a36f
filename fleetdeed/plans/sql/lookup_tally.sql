-- uses: key_lookups
SELECT list_id, key_kind, count(DISTINCT ordinal) AS processed_keys,
       count(DISTINCT ordinal) FILTER (note = '') AS found_keys,
       count(*) FILTER (note <> '') AS empty_keys, count(*) FILTER (note = '') AS record_rows
FROM (SELECT DISTINCT list_id, key_kind FROM lookup_keys WHERE key_kind IN ('serial', 'dcn'))
LEFT JOIN key_lookups USING (list_id, key_kind)
GROUP BY ALL
