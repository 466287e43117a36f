-- uses: tidy_commands, entitlements
SELECT coalesce(principal, '') AS principal, dealer_code,
       dealer_code IN (SELECT dealer_code FROM dealers) AS dealer_known,
       count(*) AS command_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM tidy_commands ANTI JOIN entitlements USING (dealer_code, principal)
GROUP BY 1, 2
