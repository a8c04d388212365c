-- uses: product_dimension
WITH prices AS (
    SELECT productid AS product_id, 'Sales' AS product_type, 'Unit Sales Price' AS price_type, productprice AS price
    FROM product
    UNION ALL
    SELECT productid, 'Rental', 'Daily Rental Price', productpricedaily FROM rentalproducts
    UNION ALL
    SELECT productid, 'Rental', 'Weekly Rental Price', productpriceweekly FROM rentalproducts
)
SELECT p.product_id, p.product_type, p.price_type, p.price, d.valid_from, d.valid_until, d.status
FROM prices p JOIN product_dimension d ON p.product_id = d.product_id AND p.product_type = d.product_type
WHERE p.price IS NOT NULL
