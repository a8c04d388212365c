-- uses: timed_revenue_lines
SELECT * EXCLUDE (entered_at) FROM timed_revenue_lines
WHERE entered_at < TIMESTAMP '2016-07-02 00:00:00' AND tdate > DATE '2016-06-30'
