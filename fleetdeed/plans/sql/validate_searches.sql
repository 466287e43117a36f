-- uses: search_terms
WITH terms AS (
    SELECT request_id, form, count(*) AS n, bool_and(lower(property) = 'makecode') AS only_make,
           bool_and((filter_type = 'stringEquals' AND len(match_values) > 0
                     AND property IN ('dcn', 'serialNumber', 'assetName', 'makeCode')) IS TRUE)
               AS sound
    FROM search_terms GROUP BY ALL
)
SELECT request_id, coalesce(form, 'filters') AS form, coalesce(n, 0)::INT AS term_count,
       CASE WHEN n IS NULL THEN 'NO_FILTER'
            WHEN n > 2 THEN 'TOO_MANY'
            WHEN n = 1 AND only_make THEN 'MAKE_ALONE'
            WHEN NOT sound THEN 'BAD_FILTER'
            WHEN len(sort_by) > 3 OR len(order_by) > coalesce(len(sort_by), 0)
                 OR len([d FOR d IN order_by IF d IN ('ASC', 'DESC')]) < len(order_by)
                 OR len([p FOR p IN sort_by
                         IF p IN ('dcn', 'serialNumber', 'assetName', 'makeCode')]) < len(sort_by)
                THEN 'BAD_SORT'
       END AS error_code
FROM search_requests LEFT JOIN terms USING (request_id)
