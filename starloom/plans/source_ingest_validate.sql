SELECT 'store_region' AS table_name, CAST((SELECT count(*) FROM store_region) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM store_region) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_region)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM store_region)) AS BIGINT) AS rows_kept
UNION ALL
SELECT 'store' AS table_name, CAST((SELECT count(*) FROM store) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM store) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM store)) AS BIGINT) AS rows_kept
UNION ALL
SELECT 'category' AS table_name, CAST((SELECT count(*) FROM category) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM category) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM category)) AS BIGINT) AS rows_kept
UNION ALL
SELECT 'vendor' AS table_name, CAST((SELECT count(*) FROM vendor) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM vendor) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vendor)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM vendor)) AS BIGINT) AS rows_kept
UNION ALL
SELECT 'product' AS table_name, CAST((SELECT count(*) FROM product) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM product) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM product)) AS BIGINT) AS rows_kept
UNION ALL
SELECT 'rentalproducts' AS table_name, CAST((SELECT count(*) FROM rentalproducts) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM rentalproducts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rentalproducts)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM rentalproducts)) AS BIGINT) AS rows_kept
UNION ALL
SELECT 'product_update' AS table_name, CAST((SELECT count(*) FROM product_update) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM product_update) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_update)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM product_update)) AS BIGINT) AS rows_kept
UNION ALL
SELECT 'shopper' AS table_name, CAST((SELECT count(*) FROM shopper) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM shopper) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shopper)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shopper)) AS BIGINT) AS rows_kept
UNION ALL
SELECT 'salestransaction' AS table_name, CAST((SELECT count(*) FROM salestransaction) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM salestransaction) - (SELECT count(*) FROM (SELECT DISTINCT * FROM salestransaction)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM salestransaction)) AS BIGINT) AS rows_kept
UNION ALL
SELECT 'soldvia' AS table_name, CAST((SELECT count(*) FROM soldvia) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM soldvia) - (SELECT count(*) FROM (SELECT DISTINCT * FROM soldvia)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM soldvia)) AS BIGINT) AS rows_kept
UNION ALL
SELECT 'rentaltransaction' AS table_name, CAST((SELECT count(*) FROM rentaltransaction) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM rentaltransaction) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rentaltransaction)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM rentaltransaction)) AS BIGINT) AS rows_kept
UNION ALL
SELECT 'rentvia' AS table_name, CAST((SELECT count(*) FROM rentvia) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM rentvia) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rentvia)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM rentvia)) AS BIGINT) AS rows_kept
