WITH RECURSIVE named AS (
    SELECT DISTINCT ccid,
           nullif(regexp_replace(lower(dcn_name), '[^\pL\p{Nd}]', '', 'g'), '') AS name
    FROM dealer_customers WHERE ccid IS NOT NULL
), reached(ccid, other) AS (
    SELECT ccid, ccid FROM named
    UNION
    SELECT r.ccid, b.ccid
    FROM reached r JOIN named a ON a.ccid = r.other JOIN named b ON b.name = a.name
)
SELECT ccid, min(other) AS group_ccid, count(*) AS group_size FROM reached GROUP BY ccid
