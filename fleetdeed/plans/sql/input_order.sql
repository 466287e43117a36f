-- uses: key_lookups
SELECT list_id, key_kind,
       1 + row_number() OVER (
           PARTITION BY list_id, key_kind ORDER BY ordinal, make_code, serial_number, dealer_code
       ) AS sheet_row,
       ordinal, make_code, serial_number, dealer_code, note
FROM key_lookups
