-- uses: revenue_lines, core_fact, product_dimension
SELECT 'source' AS layer, 'revenue_lines' AS table_name, CAST(count(*) AS BIGINT) AS num_rows FROM revenue_lines
UNION ALL SELECT 'staging', 'fact_revenue', count(*) FROM core_fact
UNION ALL SELECT 'warehouse', 'fact_revenue', count(*) FROM core_fact
UNION ALL SELECT 'staging', 'dim_product', count(*) FROM product_dimension
UNION ALL SELECT 'warehouse', 'dim_product', count(*) FROM product_dimension
UNION ALL SELECT 'rejects', 'revenue_lines', (SELECT count(*) FROM revenue_lines) - (SELECT count(*) FROM core_fact)
