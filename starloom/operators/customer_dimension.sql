SELECT CAST(row_number() OVER (ORDER BY customerid) AS BIGINT) AS customer_key, customerid AS customer_id,
       customername AS customer_name, customerzip AS customer_zip,
       DATE '2013-01-01' AS valid_from, DATE '2030-01-01' AS valid_until, 'C' AS status
FROM shopper
