-- uses: live_records
SELECT grain, dealer AS dealer_code, customer AS ccid, count(*) AS record_count,
       count(*) FILTER (has_subscription) AS covered_count,
       count(*) FILTER (NOT has_subscription) AS uncovered_count,
       count(*) FILTER (has_subscription IS NULL) AS unknown_count,
       covered_count / record_count AS coverage
FROM live_records,
     LATERAL (VALUES ('customer', dealer_code, ccid), ('dealer', dealer_code, ''),
                     ('network', '', '')) grains(grain, dealer, customer)
GROUP BY grain, dealer, customer
