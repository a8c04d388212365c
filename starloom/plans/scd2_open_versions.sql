-- uses: scd2_changed_products, product_dimension
SELECT CAST((SELECT max(product_key) FROM product_dimension) + row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key,
       product_id, 'Sales' AS product_type, product_name, vendor_id, vendor_name, category_id, category_name,
       DATE '2017-01-01' AS valid_from, DATE '2030-01-01' AS valid_until, 'C' AS status
FROM scd2_changed_products
