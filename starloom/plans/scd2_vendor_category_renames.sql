-- Every product is valued on each day on which it, its vendor or its category has a log row.
WITH product_rows AS (
    SELECT productid, productname, vendorid, categoryid, DATE '2013-01-01' AS day, NULL AS changed_at, NULL AS change_id FROM product
    UNION ALL
    SELECT productid, productname, vendorid, categoryid, greatest(CAST(changed_at AS DATE), DATE '2013-01-01'), changed_at, change_id
    FROM product_update
), products AS (
    SELECT * FROM product_rows
    QUALIFY row_number() OVER (PARTITION BY productid, day ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
), name_rows AS (
    SELECT 'vendor' AS master, vendorid AS id, vendorname AS name, DATE '2013-01-01' AS day, NULL AS changed_at, NULL AS change_id FROM vendor
    UNION ALL SELECT 'category', categoryid, categoryname, DATE '2013-01-01', NULL, NULL FROM category
    UNION ALL
    SELECT master, memberid, membername, greatest(CAST(changed_at AS DATE), DATE '2013-01-01'), changed_at, change_id FROM name_update
), names AS (
    SELECT * FROM name_rows
    QUALIFY row_number() OVER (PARTITION BY master, id, day ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
), days AS (
    SELECT productid, day FROM products UNION SELECT p.productid, n.day FROM (SELECT DISTINCT productid FROM products) p, (SELECT DISTINCT day FROM names) n
), valued AS (
    SELECT d.productid, d.day, p.productname, p.vendorid, p.categoryid, v.name AS vendorname, c.name AS categoryname
    FROM days d ASOF JOIN products p ON d.productid = p.productid AND d.day >= p.day
    ASOF JOIN (SELECT * FROM names WHERE master = 'vendor') v ON p.vendorid = v.id AND d.day >= v.day
    ASOF JOIN (SELECT * FROM names WHERE master = 'category') c ON p.categoryid = c.id AND d.day >= c.day
), opened AS (
    SELECT * FROM valued
    WINDOW w AS (PARTITION BY productid ORDER BY day)
    QUALIFY row_number() OVER w = 1 OR productname IS DISTINCT FROM lag(productname) OVER w
         OR vendorname IS DISTINCT FROM lag(vendorname) OVER w OR categoryname IS DISTINCT FROM lag(categoryname) OVER w
)
SELECT productid AS product_id, productname AS product_name, vendorid AS vendor_id, vendorname AS vendor_name,
       categoryid AS category_id, categoryname AS category_name, day AS valid_from,
       COALESCE(lead(day) OVER w - 1, DATE '2030-01-01') AS valid_until,
       CASE WHEN lead(day) OVER w IS NULL THEN 'C' ELSE 'N' END AS status
FROM opened WINDOW w AS (PARTITION BY productid ORDER BY day)
