-- uses: fact_with_attributes
SELECT store_id, tdate, CAST(sum(units_sold) AS BIGINT) AS category_units,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS category_revenue
FROM fact_with_attributes WHERE category_name = 'Footwear' GROUP BY store_id, tdate
