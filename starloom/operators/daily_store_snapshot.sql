-- uses: fact_with_attributes
-- The average is rounded half-up to six places in integer arithmetic.
WITH g AS (
    SELECT store_id, tdate, CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue,
           count(DISTINCT tid) AS num_transactions
    FROM fact_with_attributes GROUP BY store_id, tdate
)
SELECT store_id, tdate, total_revenue, CAST(num_transactions AS BIGINT) AS num_transactions,
       CAST(sign(total_revenue) * ((abs(CAST(total_revenue * 100 AS HUGEINT)) * 20000 + num_transactions)
            // (2 * num_transactions)) AS DECIMAL(24,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS avg_revenue
FROM g
