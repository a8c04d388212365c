SELECT customerid AS customer_id, true AS loaded, TIMESTAMP '2012-12-22 00:00:00' AS loaded_at, 'C' AS status FROM shopper
