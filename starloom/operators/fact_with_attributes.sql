-- Core fact rows with the member attributes that the roll-ups group or filter on.
-- uses: revenue_lines, customer_dimension, store_dimension, product_dimension
SELECT l.*, CAST(date_diff('day', DATE '2013-01-01', l.tdate) + 1 AS BIGINT) AS calendar_key,
       s.store_key, c.customer_key, p.product_key,
       p.category_id, p.category_name, c.customer_zip, s.store_zip, s.region_id, s.region_name,
       strftime(l.tdate, '%Y%m') AS month_year
FROM revenue_lines l
JOIN customer_dimension c ON l.customer_id = c.customer_id
JOIN store_dimension s ON l.store_id = s.store_id
JOIN product_dimension p ON l.product_id = p.product_id
     AND p.product_type = CASE WHEN l.revenue_type = 'Sales' THEN 'Sales' ELSE 'Rental' END
WHERE l.tdate BETWEEN DATE '2013-01-01' AND DATE '2023-12-14'
