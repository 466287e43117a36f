-- uses: filled_cells
SELECT ordinal, list_id, key_kind,
       (row_number() OVER (PARTITION BY list_id, key_kind ORDER BY ordinal))::INT AS position,
       query_key
FROM (
    SELECT * FROM filled_cells
    QUALIFY ordinal > min(ordinal) OVER (PARTITION BY list_id, key_kind)
            OR NOT contains(lower(query_key), key_kind)
)
