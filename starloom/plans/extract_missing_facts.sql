-- uses: timed_revenue_lines, timed_core_fact
-- Lines visible on the run day without those that earlier runs staged, which needed a member of every kind.
SELECT * EXCLUDE (entered_at) FROM timed_revenue_lines l
WHERE entered_at < TIMESTAMP '2016-07-02 00:00:00' AND NOT EXISTS (
    SELECT 1 FROM timed_core_fact f WHERE f.entered_at < TIMESTAMP '2016-07-01 00:00:00'
        AND f.tid = l.tid AND f.product_id = l.product_id AND f.revenue_type = l.revenue_type)
