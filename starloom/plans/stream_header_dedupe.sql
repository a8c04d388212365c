SELECT tid, customerid, storeid, tdate, entered_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY tid ORDER BY entered_at, customerid NULLS FIRST,
                                 storeid NULLS FIRST, tdate NULLS FIRST) AS delivery
    FROM salestransaction)
WHERE delivery = 1
