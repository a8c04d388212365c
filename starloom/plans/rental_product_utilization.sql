-- uses: rental_revenue_lines
WITH g AS (
    SELECT l.*, d.duration FROM rental_revenue_lines l
    JOIN (SELECT tid, productid, rentaltype, sum(duration) AS duration
          FROM (SELECT DISTINCT * FROM rentvia) WHERE rentaltype IN ('D', 'W') AND duration IS NOT NULL
          GROUP BY ALL) d
      ON l.tid = d.tid AND l.product_id = d.productid AND l.rentaltype = d.rentaltype
)
SELECT product_id, CAST(sum(CASE WHEN rentaltype = 'W' THEN duration * 7 ELSE duration END) AS BIGINT) AS rented_days,
       CAST(count(*) AS BIGINT) AS num_rentals, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM g GROUP BY product_id
