SELECT 'product' AS table_name, 'productname' AS column_name, CAST(count(*) FILTER (WHERE productname IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE length(productname) > 25) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range
FROM product
UNION ALL
SELECT 'vendor' AS table_name, 'vendorname' AS column_name, CAST(count(*) FILTER (WHERE vendorname IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE length(vendorname) > 25) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range
FROM vendor
UNION ALL
SELECT 'category' AS table_name, 'categoryname' AS column_name, CAST(count(*) FILTER (WHERE categoryname IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE length(categoryname) > 25) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range
FROM category
UNION ALL
SELECT 'shopper' AS table_name, 'customername' AS column_name, CAST(count(*) FILTER (WHERE customername IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE length(customername) > 15) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range
FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'customerzip' AS column_name, CAST(count(*) FILTER (WHERE customerzip IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE length(customerzip) > 5) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range
FROM shopper
UNION ALL
SELECT 'store' AS table_name, 'storezip' AS column_name, CAST(count(*) FILTER (WHERE storezip IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE length(storezip) > 5) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range
FROM store
UNION ALL
SELECT 'soldvia' AS table_name, 'noofitems' AS column_name, CAST(count(*) FILTER (WHERE noofitems IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS too_long, CAST(count(*) FILTER (WHERE noofitems < 1) AS BIGINT) AS out_of_range
FROM soldvia
UNION ALL
SELECT 'rentvia' AS table_name, 'duration' AS column_name, CAST(count(*) FILTER (WHERE duration IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS too_long, CAST(count(*) FILTER (WHERE duration < 1) AS BIGINT) AS out_of_range
FROM rentvia
