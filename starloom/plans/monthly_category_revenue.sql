-- uses: fact_with_attributes, category_dimension
SELECT f.month_year, f.category_id, c.category_name, CAST(sum(f.units_sold) AS BIGINT) AS units_sold,
       CAST(sum(f.revenue) AS DECIMAL(18,2)) AS revenue, CAST(count(DISTINCT f.tid) AS BIGINT) AS num_transactions
FROM fact_with_attributes f LEFT JOIN category_dimension c ON f.category_id = c.category_id
GROUP BY f.month_year, f.category_id, c.category_name
