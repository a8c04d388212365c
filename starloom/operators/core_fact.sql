-- uses: fact_with_attributes
SELECT tid, product_id, revenue_type, customer_id, store_id, tdate, units_sold, revenue,
       calendar_key, store_key, customer_key, product_key
FROM fact_with_attributes
