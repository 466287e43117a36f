SELECT dealer_code, entry.dealer_make_code, first(entry.make_code ORDER BY place) AS mapped_make
FROM (SELECT dealer_code, unnest(dealer_makes) AS entry,
             generate_subscripts(dealer_makes, 1) AS place FROM dealers)
GROUP BY ALL
