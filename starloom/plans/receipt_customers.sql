SELECT customerid AS customer_id FROM salestransaction UNION SELECT customerid FROM rentaltransaction
