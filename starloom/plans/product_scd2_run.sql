-- uses: latest_product_extract, product_dimension, scd2_changed_products
WITH members AS (SELECT * FROM product_dimension WHERE product_type = 'Sales')
SELECT m.product_id, m.product_name, m.vendor_name, m.category_name, m.valid_from,
       CASE WHEN c.product_id IS NULL THEN m.valid_until ELSE DATE '2016-12-31' END AS valid_until,
       CASE WHEN c.product_id IS NULL THEN m.status ELSE 'N' END AS status
FROM members m LEFT JOIN scd2_changed_products c ON m.product_id = c.product_id
UNION ALL
SELECT product_id, product_name, vendor_name, category_name, DATE '2017-01-01', DATE '2030-01-01', 'C'
FROM scd2_changed_products
UNION ALL
SELECT product_id, product_name, vendor_name, category_name, DATE '2017-01-01', DATE '2030-01-01', 'C'
FROM latest_product_extract WHERE product_id NOT IN (SELECT product_id FROM members)
