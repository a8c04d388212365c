WITH latest AS (
    SELECT productid, productname, productprice, vendorid, categoryid FROM (
        SELECT *, row_number() OVER (PARTITION BY productid ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM product_update) WHERE rn = 1
)
SELECT * FROM product WHERE productid NOT IN (SELECT productid FROM latest)
UNION ALL SELECT * FROM latest
