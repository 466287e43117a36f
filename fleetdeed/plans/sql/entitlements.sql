SELECT DISTINCT dealer_code, unnest(entitled_principals) AS principal FROM dealers
