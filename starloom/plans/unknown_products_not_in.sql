SELECT DISTINCT productid FROM product_update WHERE productid NOT IN (SELECT productid FROM product)
