-- uses: timed_core_fact
SELECT tid, product_id, revenue_type, tdate, units_sold, revenue FROM timed_core_fact
WHERE entered_at < TIMESTAMP '2016-07-02 00:00:00'
