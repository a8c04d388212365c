SELECT 'soldvia.tid' AS child, 'salestransaction.tid' AS parent,
       CAST(count(*) FILTER (WHERE tid IS NOT NULL AND tid NOT IN (SELECT tid FROM salestransaction WHERE tid IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE tid IS NULL) AS BIGINT) AS null_rows
FROM soldvia
UNION ALL
SELECT 'soldvia.productid' AS child, 'product.productid' AS parent,
       CAST(count(*) FILTER (WHERE productid IS NOT NULL AND productid NOT IN (SELECT productid FROM product WHERE productid IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE productid IS NULL) AS BIGINT) AS null_rows
FROM soldvia
UNION ALL
SELECT 'rentvia.tid' AS child, 'rentaltransaction.tid' AS parent,
       CAST(count(*) FILTER (WHERE tid IS NOT NULL AND tid NOT IN (SELECT tid FROM rentaltransaction WHERE tid IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE tid IS NULL) AS BIGINT) AS null_rows
FROM rentvia
UNION ALL
SELECT 'rentvia.productid' AS child, 'rentalproducts.productid' AS parent,
       CAST(count(*) FILTER (WHERE productid IS NOT NULL AND productid NOT IN (SELECT productid FROM rentalproducts WHERE productid IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE productid IS NULL) AS BIGINT) AS null_rows
FROM rentvia
UNION ALL
SELECT 'salestransaction.customerid' AS child, 'shopper.customerid' AS parent,
       CAST(count(*) FILTER (WHERE customerid IS NOT NULL AND customerid NOT IN (SELECT customerid FROM shopper WHERE customerid IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE customerid IS NULL) AS BIGINT) AS null_rows
FROM salestransaction
UNION ALL
SELECT 'rentaltransaction.customerid' AS child, 'shopper.customerid' AS parent,
       CAST(count(*) FILTER (WHERE customerid IS NOT NULL AND customerid NOT IN (SELECT customerid FROM shopper WHERE customerid IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE customerid IS NULL) AS BIGINT) AS null_rows
FROM rentaltransaction
UNION ALL
SELECT 'salestransaction.storeid' AS child, 'store.storeid' AS parent,
       CAST(count(*) FILTER (WHERE storeid IS NOT NULL AND storeid NOT IN (SELECT storeid FROM store WHERE storeid IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE storeid IS NULL) AS BIGINT) AS null_rows
FROM salestransaction
UNION ALL
SELECT 'rentaltransaction.storeid' AS child, 'store.storeid' AS parent,
       CAST(count(*) FILTER (WHERE storeid IS NOT NULL AND storeid NOT IN (SELECT storeid FROM store WHERE storeid IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE storeid IS NULL) AS BIGINT) AS null_rows
FROM rentaltransaction
UNION ALL
SELECT 'product.vendorid' AS child, 'vendor.vendorid' AS parent,
       CAST(count(*) FILTER (WHERE vendorid IS NOT NULL AND vendorid NOT IN (SELECT vendorid FROM vendor WHERE vendorid IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE vendorid IS NULL) AS BIGINT) AS null_rows
FROM product
UNION ALL
SELECT 'rentalproducts.vendorid' AS child, 'vendor.vendorid' AS parent,
       CAST(count(*) FILTER (WHERE vendorid IS NOT NULL AND vendorid NOT IN (SELECT vendorid FROM vendor WHERE vendorid IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE vendorid IS NULL) AS BIGINT) AS null_rows
FROM rentalproducts
UNION ALL
SELECT 'product_update.vendorid' AS child, 'vendor.vendorid' AS parent,
       CAST(count(*) FILTER (WHERE vendorid IS NOT NULL AND vendorid NOT IN (SELECT vendorid FROM vendor WHERE vendorid IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE vendorid IS NULL) AS BIGINT) AS null_rows
FROM product_update
UNION ALL
SELECT 'product.categoryid' AS child, 'category.categoryid' AS parent,
       CAST(count(*) FILTER (WHERE categoryid IS NOT NULL AND categoryid NOT IN (SELECT categoryid FROM category WHERE categoryid IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE categoryid IS NULL) AS BIGINT) AS null_rows
FROM product
UNION ALL
SELECT 'rentalproducts.categoryid' AS child, 'category.categoryid' AS parent,
       CAST(count(*) FILTER (WHERE categoryid IS NOT NULL AND categoryid NOT IN (SELECT categoryid FROM category WHERE categoryid IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE categoryid IS NULL) AS BIGINT) AS null_rows
FROM rentalproducts
UNION ALL
SELECT 'product_update.categoryid' AS child, 'category.categoryid' AS parent,
       CAST(count(*) FILTER (WHERE categoryid IS NOT NULL AND categoryid NOT IN (SELECT categoryid FROM category WHERE categoryid IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE categoryid IS NULL) AS BIGINT) AS null_rows
FROM product_update
UNION ALL
SELECT 'store.regionid' AS child, 'store_region.regionid' AS parent,
       CAST(count(*) FILTER (WHERE regionid IS NOT NULL AND regionid NOT IN (SELECT regionid FROM store_region WHERE regionid IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE regionid IS NULL) AS BIGINT) AS null_rows
FROM store
