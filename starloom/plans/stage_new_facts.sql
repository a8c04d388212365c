-- uses: timed_core_fact
SELECT tid, product_id, revenue_type, tdate, units_sold, revenue, calendar_key, false AS loaded,
       TIMESTAMP '2016-07-01 23:59:59' AS loaded_at
FROM timed_core_fact
WHERE entered_at >= TIMESTAMP '2016-07-01 00:00:00' AND entered_at < TIMESTAMP '2016-07-02 00:00:00'
