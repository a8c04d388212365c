-- uses: rental_revenue_lines
SELECT * EXCLUDE (rentaltype) FROM rental_revenue_lines WHERE rentaltype = 'D'
