-- uses: report_records, blank_record
WITH entries AS (
    SELECT DISTINCT entry_id, dealer_code, lower(CLEANED(serial_number)) AS serial_key,
           lower(CLEANED(make_code)) AS make_key
    FROM dealer_ledger
), found AS (
    SELECT entry_id, true AS is_found,
           r.* REPLACE (if(r.dealer_code = e.dealer_code, r.dcn, '') AS dcn)
    FROM entries e JOIN report_records r ON lower(r.serial_number) = serial_key
    WHERE make_key IS NULL OR make_key = lower(r.make_code)
)
SELECT * FROM found
UNION ALL
SELECT entry_id, false, b.* FROM entries, blank_record b
WHERE entry_id NOT IN (SELECT entry_id FROM found)
