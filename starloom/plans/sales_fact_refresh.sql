-- uses: revenue_fact_refresh
SELECT * FROM revenue_fact_refresh WHERE revenue_type = 'Sales'
