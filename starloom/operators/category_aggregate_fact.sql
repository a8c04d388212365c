-- uses: fact_with_attributes
SELECT tdate, customer_id, store_id, category_id, CAST(sum(units_sold) AS BIGINT) AS units_sold,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM fact_with_attributes GROUP BY tdate, customer_id, store_id, category_id
