WITH k AS (
    SELECT 'store_region' AS table_name, regionid AS k1, '' AS k2, '' AS k3 FROM store_region
    UNION ALL SELECT 'store', storeid, '', '' FROM store
    UNION ALL SELECT 'category', categoryid, '', '' FROM category
    UNION ALL SELECT 'vendor', vendorid, '', '' FROM vendor
    UNION ALL SELECT 'product', productid, '', '' FROM product
    UNION ALL SELECT 'rentalproducts', productid, '', '' FROM rentalproducts
    UNION ALL SELECT 'product_update', CAST(change_id AS VARCHAR), '', '' FROM product_update
    UNION ALL SELECT 'shopper', customerid, '', '' FROM shopper
    UNION ALL SELECT 'salestransaction', tid, '', '' FROM salestransaction
    UNION ALL SELECT 'soldvia', tid, productid, '' FROM soldvia
    UNION ALL SELECT 'rentaltransaction', tid, '', '' FROM rentaltransaction
    UNION ALL SELECT 'rentvia', tid, productid, rentaltype FROM rentvia
), g AS (
    SELECT table_name, k1, k2, k3, count(*) AS n, (k1 IS NULL OR k2 IS NULL OR k3 IS NULL) AS has_null
    FROM k GROUP BY ALL
)
SELECT table_name,
       CAST(count(*) FILTER (WHERE NOT has_null AND n > 1) AS BIGINT) AS duplicate_keys,
       CAST(COALESCE(sum(n - 1) FILTER (WHERE NOT has_null AND n > 1), 0) AS BIGINT) AS excess_rows,
       CAST(COALESCE(sum(n) FILTER (WHERE has_null), 0) AS BIGINT) AS null_key_rows
FROM g GROUP BY table_name
