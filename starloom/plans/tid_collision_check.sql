WITH s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tid ORDER BY entered_at, customerid NULLS FIRST,
                                               storeid NULLS FIRST, tdate NULLS FIRST) AS rn
                   FROM salestransaction) WHERE rn = 1
), r AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tid ORDER BY entered_at, customerid NULLS FIRST,
                                               storeid NULLS FIRST, tdate NULLS FIRST) AS rn
                   FROM rentaltransaction) WHERE rn = 1
)
SELECT s.tid, s.storeid AS sales_store_id, s.tdate AS sales_tdate, r.storeid AS rental_store_id,
       r.tdate AS rental_tdate, COALESCE(s.storeid = r.storeid AND s.tdate = r.tdate, false) AS same_store_day
FROM s JOIN r ON s.tid = r.tid
