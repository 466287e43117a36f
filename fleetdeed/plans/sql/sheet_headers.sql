-- Each sheet's normalised headers, and where its serial is, for the sheets that have one.
SELECT sheet_id, cells AS titles,
       [regexp_replace(lower(cell), '[ _/.-]', '', 'g') FOR cell IN cells] AS h,
       coalesce(list_position(h, 'serial'), list_position(h, 'serialnumber')) AS serial_at
FROM sheet_rows WHERE row_no = 1 AND serial_at IS NOT NULL
