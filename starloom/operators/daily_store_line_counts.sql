-- uses: fact_with_attributes
SELECT store_id, tdate, CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue, CAST(count(*) AS BIGINT) AS num_lines
FROM fact_with_attributes GROUP BY store_id, tdate
