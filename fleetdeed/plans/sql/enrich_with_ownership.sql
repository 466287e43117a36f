-- uses: current_owner
SELECT entry_id, ccid AS owner_ccid, dealer_codes AS owner_dealer_codes, has_subscription,
       list_contains(split(dealer_codes, ','), dealer_code) AS owned_through_dealer
FROM dealer_ledger l
LEFT JOIN current_owner o
    ON o.make_code = TRIMMED(l.make_code) AND o.serial_number = CLEANED(l.serial_number)
