-- uses: product_extract
-- Versions open where the tracked names differ from the previous day's row.
WITH daily AS (
    SELECT * FROM (
        SELECT *, CAST(changed_at AS DATE) AS day,
               row_number() OVER (PARTITION BY productid, CAST(changed_at AS DATE)
                                  ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM product_update)) WHERE rn = 1
), flat AS (
    SELECT d.productid AS product_id, d.productname AS product_name, d.vendorid AS vendor_id,
           v.vendorname AS vendor_name, d.categoryid AS category_id, c.categoryname AS category_name,
           d.day, 1 AS origin
    FROM daily d JOIN vendor v ON d.vendorid = v.vendorid JOIN category c ON d.categoryid = c.categoryid
), seq AS (
    SELECT product_id, product_name, vendor_id, vendor_name, category_id, category_name,
           DATE '2013-01-01' AS day, 0 AS origin FROM product_extract
    UNION ALL SELECT * FROM flat
), marked AS (
    SELECT *, row_number() OVER w AS rn, lag(product_name) OVER w AS p_name,
           lag(vendor_name) OVER w AS p_vendor, lag(category_name) OVER w AS p_category
    FROM seq WINDOW w AS (PARTITION BY product_id ORDER BY day, origin)
), opened AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, day ORDER BY origin DESC) AS r2
        FROM marked
        WHERE rn = 1 OR product_name IS DISTINCT FROM p_name OR vendor_name IS DISTINCT FROM p_vendor
              OR category_name IS DISTINCT FROM p_category) WHERE r2 = 1
)
SELECT product_id, product_name, vendor_id, vendor_name, category_id, category_name, day AS valid_from,
       COALESCE(lead(day) OVER (PARTITION BY product_id ORDER BY day) - 1, DATE '2030-01-01') AS valid_until,
       CASE WHEN lead(day) OVER (PARTITION BY product_id ORDER BY day) IS NULL THEN 'C' ELSE 'N' END AS status
FROM opened
