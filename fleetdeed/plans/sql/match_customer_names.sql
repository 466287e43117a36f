-- Compares every entry with every account of its dealer. Ties go to the least customer number.
WITH named AS (
    SELECT *, list_distinct([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS grams
    FROM (
        SELECT * REPLACE (regexp_replace(lower(name), '[^\pL\p{Nd}]', '', 'g') AS name)
        FROM (
            SELECT DISTINCT entry_id, dealer_code, NULL AS dcn, customer_name AS name
            FROM dealer_ledger l WHERE CLEANED(l.dcn) IS NULL
            UNION ALL
            SELECT NULL, dealer_code, dcn, dcn_name FROM dealer_customers WHERE is_active
        )
    )
    WHERE length(name) >= 3
)
SELECT e.entry_id, dealer_code, a.dcn,
       len(list_intersect(e.grams, a.grams)) / len(list_distinct(e.grams || a.grams)) AS similarity
FROM named e JOIN named a USING (dealer_code)
WHERE e.entry_id IS NOT NULL AND a.dcn IS NOT NULL AND similarity >= 0.7
QUALIFY row_number() OVER (PARTITION BY e.entry_id ORDER BY similarity DESC, a.dcn) = 1
