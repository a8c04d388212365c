-- uses: fact_with_attributes
SELECT customer_id, min(tdate) AS first_date, max(tdate) AS last_date,
       CAST(count(DISTINCT tid) AS BIGINT) AS num_transactions, CAST(count(DISTINCT store_id) AS BIGINT) AS num_stores,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue
FROM fact_with_attributes GROUP BY customer_id
