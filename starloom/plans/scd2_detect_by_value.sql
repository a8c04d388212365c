-- uses: latest_product_extract, product_dimension
WITH members AS (SELECT * FROM product_dimension WHERE product_type = 'Sales' AND status = 'C')
SELECT DISTINCT e.product_id FROM latest_product_extract e
WHERE e.product_id IN (SELECT product_id FROM members)
  AND ((e.product_name IS NOT NULL AND e.product_name NOT IN (SELECT product_name FROM members WHERE product_name IS NOT NULL))
    OR (e.vendor_name IS NOT NULL AND e.vendor_name NOT IN (SELECT vendor_name FROM members WHERE vendor_name IS NOT NULL))
    OR (e.category_name IS NOT NULL AND e.category_name NOT IN (SELECT category_name FROM members WHERE category_name IS NOT NULL)))
