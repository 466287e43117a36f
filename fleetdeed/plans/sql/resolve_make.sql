-- uses: tidy_commands, dealer_shorthands
SELECT seq, if(error_code IS NULL, make_code, NULL) AS make_code,
       if(error_code IS NULL, make_name, NULL) AS make_name, error_code
FROM (
    SELECT seq, m.make_code, m.make_name,
           CASE WHEN c.make_code IS NULL AND c.dealer_make_code IS NULL THEN '400.202'
                WHEN c.make_code IS NOT NULL AND c.dealer_make_code IS NOT NULL
                    THEN 'MAKE_AMBIGUOUS'
                WHEN c.make_code IS NULL AND s.dealer_code IS NULL THEN '400.208'
                WHEN m.make_code IS NULL THEN '400.209'
           END AS error_code
    FROM tidy_commands c
    LEFT JOIN dealer_shorthands s USING (dealer_code, dealer_make_code)
    LEFT JOIN makes m ON m.make_code = coalesce(c.make_code, s.mapped_make)
)
