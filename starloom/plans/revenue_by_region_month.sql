-- uses: fact_with_attributes
SELECT region_id, any_value(region_name) AS region_name, month_year,
       CAST(COALESCE(sum(revenue) FILTER (WHERE revenue_type = 'Sales'), 0) AS DECIMAL(18,2)) AS sales_revenue,
       CAST(COALESCE(sum(revenue) FILTER (WHERE revenue_type <> 'Sales'), 0) AS DECIMAL(18,2)) AS rental_revenue
FROM fact_with_attributes GROUP BY region_id, month_year
