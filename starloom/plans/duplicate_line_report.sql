WITH d AS (SELECT tid, productid, noofitems, count(*) AS copies FROM soldvia GROUP BY ALL)
SELECT tid, productid, CAST(sum(copies) AS BIGINT) AS num_rows, CAST(count(*) AS BIGINT) AS num_distinct_rows,
       CAST(sum(noofitems) AS BIGINT) AS total_items
FROM d GROUP BY tid, productid HAVING sum(copies) > 1
