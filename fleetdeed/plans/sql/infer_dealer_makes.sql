-- uses: tidy_commands, dealer_shorthands
WITH votes AS (
    SELECT dealer_code, dealer_make_code, a.make_code AS inferred_make,
           count(DISTINCT serial_number) AS vote_count
    FROM tidy_commands
    JOIN (FROM assets QUALIFY count(*) OVER (PARTITION BY serial_number) = 1) a
        USING (serial_number)
    WHERE dealer_make_code IS NOT NULL
    GROUP BY ALL
)
SELECT votes.*,
       (sum(vote_count) OVER (PARTITION BY dealer_code, dealer_make_code))::BIGINT AS total_votes,
       mapped_make,
       CASE WHEN mapped_make IS NULL THEN 'UNMAPPED'
            WHEN mapped_make = inferred_make THEN 'AGREES' ELSE 'CONFLICTS' END AS verdict
FROM votes LEFT JOIN dealer_shorthands USING (dealer_code, dealer_make_code)
QUALIFY row_number() OVER (
    PARTITION BY dealer_code, dealer_make_code ORDER BY vote_count DESC, inferred_make) = 1
