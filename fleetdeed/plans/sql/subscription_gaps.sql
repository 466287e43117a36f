-- uses: live_records, owning_records
SELECT make_code, serial_number, dealer_code, dcn, r.ccid, dcn_name,
       EXISTS (FROM live_records l WHERE l.make_code = r.make_code
               AND l.serial_number = r.serial_number AND l.has_subscription) AS covered_elsewhere,
       (SELECT count(*) FROM owning_records o WHERE o.dealer_code = r.dealer_code
        AND o.ccid = r.ccid AND o.has_subscription) AS customer_subscriptions
FROM owning_records r LEFT JOIN dealer_customers USING (dealer_code, dcn)
WHERE has_subscription IS NOT TRUE
