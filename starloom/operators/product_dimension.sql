-- uses: product_extract
WITH members AS (
    SELECT product_id, 'Sales' AS product_type, product_name, vendor_id, vendor_name, category_id, category_name
    FROM product_extract
    UNION ALL
    SELECT r.productid, 'Rental', r.productname, r.vendorid, v.vendorname, r.categoryid, c.categoryname
    FROM rentalproducts r JOIN vendor v ON r.vendorid = v.vendorid JOIN category c ON r.categoryid = c.categoryid
)
SELECT CAST(row_number() OVER (ORDER BY product_id, product_type) AS BIGINT) AS product_key, *,
       DATE '2013-01-01' AS valid_from, DATE '2030-01-01' AS valid_until, 'C' AS status
FROM members
