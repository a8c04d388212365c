-- uses: fact_with_attributes
SELECT month_year, CAST(store_rank AS INTEGER) AS store_rank, store_id, revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY month_year ORDER BY revenue DESC, store_id) AS store_rank
    FROM (SELECT month_year, store_id, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
          FROM fact_with_attributes GROUP BY month_year, store_id))
WHERE store_rank <= 5
