-- uses: sales_revenue_lines, rental_revenue_lines
SELECT * FROM sales_revenue_lines
UNION ALL
SELECT * EXCLUDE (rentaltype) FROM rental_revenue_lines
