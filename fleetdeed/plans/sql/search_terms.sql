-- One row per request and term, from its flat fields or else from its filters.
WITH flat AS (
    SELECT request_id, 'flat' AS form, 'stringEquals' AS filter_type, property,
           [CLEANED(given)] AS match_values, case_sensitive IS TRUE AS exact
    FROM search_requests,
         LATERAL (VALUES ('dcn', dcn), ('serialNumber', serial_number), ('assetName', asset_name),
                         ('makeCode', make_code)) fields(property, given)
    WHERE CLEANED(given) IS NOT NULL
), structured AS (
    SELECT request_id, 'filters', term.filter_type, term.property_name,
           [CLEANED(v) FOR v IN term.match_values IF CLEANED(v) IS NOT NULL],
           term.is_case_sensitive IS TRUE
    FROM (SELECT request_id, unnest(filters) AS term FROM search_requests)
    WHERE request_id NOT IN (SELECT request_id FROM flat)
)
SELECT *, row_number() OVER () AS term_id FROM (FROM flat UNION ALL FROM structured)
