-- uses: scd2_changed_products
SELECT product_id, product_name AS new_product_name, old_product_name FROM scd2_changed_products
