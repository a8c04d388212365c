-- Revenue of every rented (tid, product, code) for codes exactly 'D' and 'W'.
WITH hdr AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tid ORDER BY entered_at, customerid NULLS FIRST,
                                     storeid NULLS FIRST, tdate NULLS FIRST) AS rn
        FROM rentaltransaction) WHERE rn = 1
), grp AS (
    SELECT tid, productid, rentaltype, sum(duration) AS duration
    FROM (SELECT DISTINCT * FROM rentvia)
    WHERE rentaltype IN ('D', 'W') AND duration IS NOT NULL
    GROUP BY tid, productid, rentaltype
), priced AS (
    SELECT g.*, h.customerid, h.storeid, h.tdate,
           CASE WHEN g.rentaltype = 'D' THEN r.productpricedaily ELSE r.productpriceweekly END AS rate
    FROM grp g JOIN hdr h ON g.tid = h.tid JOIN rentalproducts r ON g.productid = r.productid
)
SELECT tid, productid AS product_id,
       CASE WHEN rentaltype = 'D' THEN 'Rental, Daily' ELSE 'Rental, Weekly' END AS revenue_type,
       customerid AS customer_id, storeid AS store_id, tdate, CAST(0 AS INTEGER) AS units_sold,
       CAST(CAST(duration AS DECIMAL(18,0)) * rate AS DECIMAL(18,2)) AS revenue, rentaltype
FROM priced WHERE rate IS NOT NULL
