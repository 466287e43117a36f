-- The result rows of every filled cell, headings included.
-- uses: filled_cells, report_records, blank_record
WITH found AS (
    SELECT k.*, r.* FROM filled_cells k
    JOIN report_records r ON lower(r.serial_number) = lower(k.query_key)
    WHERE k.key_kind = 'serial'
    UNION ALL
    SELECT k.*, r.* FROM filled_cells k
    JOIN report_records r ON lower(r.dcn) = lower(k.query_key) AND r.dealer_code = k.party_number
    WHERE k.key_kind = 'dcn'
)
SELECT * REPLACE (if(dealer_code = party_number, dcn, '') AS dcn), '' AS note FROM found
UNION ALL
SELECT k.*, b.*, if(key_kind = 'dcn', 'NO ACTIVE RECORDS', 'NOT IN REGISTRY')
FROM filled_cells k, blank_record b
WHERE k.ordinal NOT IN (SELECT ordinal FROM found)
