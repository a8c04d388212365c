-- uses: revenue_lines
WITH hdr AS (
    SELECT 'Sales' AS kind, * FROM (SELECT *, row_number() OVER (PARTITION BY tid ORDER BY entered_at, customerid NULLS FIRST,
                                               storeid NULLS FIRST, tdate NULLS FIRST) AS rn
                   FROM salestransaction) WHERE rn = 1
    UNION ALL
    SELECT 'Rental', * FROM (SELECT *, row_number() OVER (PARTITION BY tid ORDER BY entered_at, customerid NULLS FIRST,
                                               storeid NULLS FIRST, tdate NULLS FIRST) AS rn
                   FROM rentaltransaction) WHERE rn = 1
), rev AS (
    SELECT tid, CASE WHEN revenue_type = 'Sales' THEN 'Sales' ELSE 'Rental' END AS kind, sum(revenue) AS revenue
    FROM revenue_lines GROUP BY ALL
)
SELECT h.kind, CAST(date_diff('day', h.tdate, CAST(h.entered_at AS DATE)) AS INTEGER) AS lag_days,
       CAST(count(DISTINCT h.tid) AS BIGINT) AS num_transactions,
       CAST(COALESCE(sum(r.revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM hdr h LEFT JOIN rev r ON h.tid = r.tid AND h.kind = r.kind
WHERE h.tdate IS NOT NULL
GROUP BY ALL
