-- uses: search_terms, validate_searches, report_records
WITH asked AS (
    SELECT request_id, t.form, term_count, term_id, property, exact, unnest(match_values) AS given,
           coalesce(nullif(party_number, ''), 'D000') AS viewer, sort_by, order_by
    FROM search_terms t JOIN validate_searches USING (request_id)
    JOIN search_requests USING (request_id)
    WHERE error_code IS NULL
), offered AS (
    SELECT r AS record, property, stored
    FROM report_records r,
         LATERAL (VALUES ('dcn', dcn), ('serialNumber', serial_number), ('assetName', asset_name),
                         ('makeCode', make_code)) fields(property, stored)
), candidates AS (
    -- A make has far too many records to start from, unless a request asks for nothing else.
    SELECT DISTINCT request_id, record
    FROM (FROM asked QUALIFY property <> 'makeCode'
                             OR bool_and(property = 'makeCode') OVER (PARTITION BY request_id)) a
    JOIN offered o ON a.property = o.property AND lower(given) = lower(stored)
), matched AS (
    SELECT request_id, form, term_count, viewer, sort_by, order_by, record
    FROM (
        SELECT *, CASE property WHEN 'dcn' THEN if(record.dealer_code = viewer, record.dcn, '')
                                WHEN 'serialNumber' THEN record.serial_number
                                WHEN 'assetName' THEN record.asset_name
                                ELSE record.make_code END AS shown
        FROM asked JOIN candidates USING (request_id)
    )
    WHERE if(exact, given = shown, lower(given) = lower(shown))
    GROUP BY ALL HAVING count(DISTINCT term_id) = term_count
), sortable AS (
    SELECT request_id, form, order_by, stored_dcn, record,
           [nullif(CASE p WHEN 'dcn' THEN record.dcn WHEN 'serialNumber' THEN record.serial_number
                          WHEN 'assetName' THEN record.asset_name ELSE record.make_code END, '')
            FOR p IN sort_by] AS keys
    FROM (
        SELECT * REPLACE (
                   struct_update(record, dcn := if(record.dealer_code = viewer, record.dcn, ''))
                   AS record),
               matched.record.dcn AS stored_dcn
        FROM matched
    )
)
SELECT form, request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY
           if(order_by[1] = 'DESC', keys[1], NULL) DESC NULLS LAST, keys[1] NULLS LAST,
           if(order_by[2] = 'DESC', keys[2], NULL) DESC NULLS LAST, keys[2] NULLS LAST,
           if(order_by[3] = 'DESC', keys[3], NULL) DESC NULLS LAST, keys[3] NULLS LAST,
           record.make_code, record.serial_number, record.dealer_code, stored_dcn
       ))::INT AS position,
       record.*
FROM sortable
