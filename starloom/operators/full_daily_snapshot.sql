-- uses: daily_store_snapshot, category_store_day, local_revenue, expensive_transactions
SELECT b.*, COALESCE(c.category_units, 0) AS category_units,
       COALESCE(c.category_revenue, CAST(0 AS DECIMAL(18,2))) AS category_revenue,
       COALESCE(l.local_revenue, CAST(0 AS DECIMAL(18,2))) AS local_revenue,
       COALESCE(e.expensive_transactions, 0) AS expensive_transactions
FROM daily_store_snapshot b
LEFT JOIN category_store_day c USING (store_id, tdate)
LEFT JOIN local_revenue l USING (store_id, tdate)
LEFT JOIN expensive_transactions e USING (store_id, tdate)
