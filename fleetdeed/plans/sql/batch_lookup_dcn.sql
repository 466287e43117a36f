-- uses: key_lookups
SELECT * EXCLUDE (key_kind) FROM key_lookups WHERE key_kind = 'dcn'
