SELECT ordinal, CLEANED(raw_key) AS clean_key,
       coalesce(clean_key, '') <> coalesce(raw_key, '') AS changed
FROM lookup_keys
