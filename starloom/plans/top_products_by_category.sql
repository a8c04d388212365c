-- uses: fact_with_attributes
SELECT category_id, CAST(product_rank AS INTEGER) AS product_rank, product_id, units_sold, revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY units_sold DESC, revenue DESC, product_id) AS product_rank
    FROM (SELECT category_id, product_id, CAST(sum(units_sold) AS BIGINT) AS units_sold,
                 CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
          FROM fact_with_attributes WHERE revenue_type = 'Sales' GROUP BY category_id, product_id))
WHERE product_rank <= 10
