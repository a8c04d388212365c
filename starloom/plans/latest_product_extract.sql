-- Each product's latest change, flattened; unknown vendor or category drop it.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY productid ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM product_update) WHERE rn = 1
)
SELECT l.productid AS product_id, l.productname AS product_name, l.productprice AS product_price,
       l.vendorid AS vendor_id, v.vendorname AS vendor_name, l.categoryid AS category_id, c.categoryname AS category_name
FROM latest l JOIN vendor v ON l.vendorid = v.vendorid JOIN category c ON l.categoryid = c.categoryid
