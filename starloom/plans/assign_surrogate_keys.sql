SELECT customerid AS customer_id, CAST(1000 + row_number() OVER (ORDER BY customerid) AS BIGINT) AS customer_key
FROM shopper WHERE NOT suffix(customerid, '0')
