SELECT * FROM shopper
WHERE customerid NOT IN (SELECT customerid FROM salestransaction WHERE customerid IS NOT NULL)
