-- uses: sales_revenue_lines, rental_revenue_lines
-- Revenue lines with the first delivery time of their header.
WITH sh AS (SELECT tid, min(entered_at) AS entered_at FROM salestransaction GROUP BY tid),
     rh AS (SELECT tid, min(entered_at) AS entered_at FROM rentaltransaction GROUP BY tid)
SELECT l.*, sh.entered_at FROM sales_revenue_lines l JOIN sh ON l.tid = sh.tid
UNION ALL
SELECT l.* EXCLUDE (rentaltype), rh.entered_at FROM rental_revenue_lines l JOIN rh ON l.tid = rh.tid
