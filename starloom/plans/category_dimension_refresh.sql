-- uses: category_dimension
WITH rows AS (
    SELECT 'S' AS kind, productid, vendorid, categoryid, DATE '2013-01-01' AS day, NULL AS changed_at, NULL AS change_id FROM product
    UNION ALL SELECT 'R', productid, vendorid, categoryid, DATE '2013-01-01', NULL, NULL FROM rentalproducts
    UNION ALL SELECT 'S', productid, vendorid, categoryid, greatest(CAST(changed_at AS DATE), DATE '2013-01-01'), changed_at, change_id
    FROM product_update
    UNION ALL SELECT 'R', productid, vendorid, categoryid, greatest(CAST(changed_at AS DATE), DATE '2013-01-01'), changed_at, change_id
    FROM rentalproducts_update
), by_day AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (PARTITION BY kind, productid, day ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
), periods AS (
    SELECT *, COALESCE(lead(day) OVER (PARTITION BY kind, productid ORDER BY day) - 1, DATE '2030-01-01') AS until FROM by_day
), known AS (
    SELECT master, id, min(since) AS since FROM (
        SELECT 'vendor' AS master, vendorid AS id, DATE '2013-01-01' AS since FROM vendor
        UNION ALL SELECT 'category', categoryid, DATE '2013-01-01' FROM category
        UNION ALL SELECT master, memberid, CAST(changed_at AS DATE) FROM name_update) GROUP BY ALL
), fresh AS (
    SELECT DISTINCT p.categoryid AS category_id
    FROM periods p JOIN known v ON v.master = 'vendor' AND v.id = p.vendorid JOIN known c ON c.master = 'category' AND c.id = p.categoryid
    WHERE p.until >= greatest(v.since, c.since) AND p.categoryid NOT IN (SELECT category_id FROM category_dimension)
), ids AS (
    SELECT category_key, category_id FROM category_dimension
    UNION ALL SELECT (SELECT max(category_key) FROM category_dimension) + row_number() OVER (ORDER BY category_id), category_id FROM fresh
), last_names AS (
    SELECT memberid, membername FROM name_update WHERE master = 'category'
    QUALIFY row_number() OVER (PARTITION BY memberid ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT i.category_key, i.category_id, COALESCE(n.membername, c.categoryname) AS category_name
FROM ids i LEFT JOIN last_names n ON n.memberid = i.category_id LEFT JOIN category c ON c.categoryid = i.category_id
