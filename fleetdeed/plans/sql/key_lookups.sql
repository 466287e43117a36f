-- uses: cell_lookups, read_key_list
SELECT list_id, * EXCLUDE (list_id, party_number) FROM cell_lookups
WHERE ordinal IN (SELECT ordinal FROM read_key_list)
