SELECT ordinal, list_id, key_kind, party_number, CLEANED(raw_key) AS query_key
FROM lookup_keys
WHERE key_kind IN ('serial', 'dcn') AND query_key IS NOT NULL
