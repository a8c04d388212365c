WITH intro AS (
    SELECT productid, CAST(min(changed_at) AS DATE) AS intro_date FROM product_update
    WHERE productid NOT IN (SELECT productid FROM product) GROUP BY productid
), hdr AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tid ORDER BY entered_at, customerid NULLS FIRST,
                                               storeid NULLS FIRST, tdate NULLS FIRST) AS rn
                   FROM salestransaction) WHERE rn = 1
), lines AS (
    SELECT g.productid, h.tdate FROM (
        SELECT tid, productid FROM (SELECT DISTINCT * FROM soldvia) WHERE noofitems IS NOT NULL GROUP BY tid, productid) g
    JOIN hdr h ON g.tid = h.tid
)
SELECT i.productid AS product_id, i.intro_date, min(l.tdate) AS first_sale_date,
       CAST(count(l.tdate) FILTER (WHERE l.tdate < i.intro_date) AS BIGINT) AS lines_before_intro
FROM intro i LEFT JOIN lines l ON i.productid = l.productid
GROUP BY i.productid, i.intro_date
