-- uses: product_history_replay
SELECT product_id, product_name, vendor_id, vendor_name, category_id, category_name, valid_from, valid_until
FROM product_history_replay WHERE valid_from <= DATE '2015-06-30' AND DATE '2015-06-30' <= valid_until
