-- uses: product_dimension
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY productid ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM product_update WHERE changed_at < TIMESTAMP '2015-01-01 00:00:00') WHERE rn = 1
), flat AS (
    SELECT l.productid AS product_id, l.productname AS product_name, l.vendorid AS vendor_id, v.vendorname AS vendor_name,
           l.categoryid AS category_id, c.categoryname AS category_name
    FROM latest l JOIN vendor v ON l.vendorid = v.vendorid JOIN category c ON l.categoryid = c.categoryid
    WHERE l.productid NOT IN (SELECT product_id FROM product_dimension WHERE product_type = 'Sales')
)
SELECT CAST((SELECT max(product_key) FROM product_dimension) + row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key,
       product_id, 'Sales' AS product_type, product_name, vendor_id, vendor_name, category_id, category_name,
       DATE '2014-12-31' AS valid_from, DATE '2030-01-01' AS valid_until, 'C' AS status
FROM flat
