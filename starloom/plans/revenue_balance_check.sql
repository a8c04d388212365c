-- uses: fact_with_attributes, category_aggregate_fact, daily_store_snapshot
SELECT 'core_fact' AS table_name, CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS num_rows FROM fact_with_attributes
UNION ALL
SELECT 'category_aggregate_fact', CAST(COALESCE(sum(revenue), 0) AS DECIMAL(18,2)), count(*) FROM category_aggregate_fact
UNION ALL
SELECT 'daily_store_snapshot', CAST(COALESCE(sum(total_revenue), 0) AS DECIMAL(18,2)), count(*) FROM daily_store_snapshot
