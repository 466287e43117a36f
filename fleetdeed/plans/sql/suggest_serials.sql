-- Edit distances here count bytes, so one edit is spelt out on code points instead.
-- uses: batch_lookup_serial, live_records
WITH missed AS (
    SELECT lower(query_key) AS k, count(*) AS times_asked FROM batch_lookup_serial
    WHERE note <> '' AND length(query_key) BETWEEN 4 AND 50 GROUP BY ALL
), known AS (
    SELECT lower(serial_number) AS s, count(*) AS record_count FROM live_records GROUP BY ALL
), key_cuts AS (
    SELECT *, k[:place] AS head, k[place + width + 1:] AS tail
    FROM missed, range(length(k) + 1) p(place), range(2) w(width)
), serial_cuts AS (
    SELECT *, s[:place] AS head, s[place + width + 1:] AS tail
    FROM known, range(length(s) + 1) p(place), range(2) w(width)
)
SELECT DISTINCT k AS missed_key, s AS suggested_serial, times_asked, record_count
FROM key_cuts JOIN serial_cuts USING (head, tail)
