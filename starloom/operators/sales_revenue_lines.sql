-- Units and revenue of every sold (tid, product), valued at the list price.
WITH hdr AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tid ORDER BY entered_at, customerid NULLS FIRST,
                                     storeid NULLS FIRST, tdate NULLS FIRST) AS rn
        FROM salestransaction) WHERE rn = 1
), grp AS (
    SELECT tid, productid, sum(noofitems) AS units
    FROM (SELECT DISTINCT * FROM soldvia) WHERE noofitems IS NOT NULL
    GROUP BY tid, productid
)
SELECT g.tid, g.productid AS product_id, 'Sales' AS revenue_type, h.customerid AS customer_id,
       h.storeid AS store_id, h.tdate, CAST(g.units AS INTEGER) AS units_sold,
       CAST(CAST(g.units AS DECIMAL(18,0)) * p.productprice AS DECIMAL(18,2)) AS revenue
FROM grp g JOIN hdr h ON g.tid = h.tid JOIN product p ON g.productid = p.productid
WHERE p.productprice IS NOT NULL
