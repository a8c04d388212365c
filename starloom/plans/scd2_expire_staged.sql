-- uses: scd2_changed_products
SELECT product_id, 'Sales' AS product_type, old_valid_from AS valid_from, DATE '2016-12-31' AS valid_until, 'N' AS status
FROM scd2_changed_products
