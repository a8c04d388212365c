-- uses: latest_product_extract, product_dimension
SELECT e.*, d.product_key AS old_product_key, d.valid_from AS old_valid_from, d.product_name AS old_product_name
FROM latest_product_extract e JOIN product_dimension d
  ON e.product_id = d.product_id AND d.product_type = 'Sales' AND d.status = 'C'
WHERE e.product_name IS DISTINCT FROM d.product_name OR e.vendor_name IS DISTINCT FROM d.vendor_name
   OR e.category_name IS DISTINCT FROM d.category_name
