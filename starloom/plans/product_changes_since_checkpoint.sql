SELECT DISTINCT * FROM product_update
WHERE change_id > (SELECT COALESCE(max(change_id), -1) FROM product_update WHERE changed_at < TIMESTAMP '2015-01-01 00:00:00')
