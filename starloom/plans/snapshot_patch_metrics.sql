-- uses: daily_store_snapshot, category_store_day, local_revenue, expensive_transactions
SELECT b.*, c.category_units, c.category_revenue, l.local_revenue, e.expensive_transactions
FROM daily_store_snapshot b
LEFT JOIN category_store_day c USING (store_id, tdate)
LEFT JOIN local_revenue l USING (store_id, tdate)
LEFT JOIN expensive_transactions e USING (store_id, tdate)
