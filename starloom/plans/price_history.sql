WITH daily AS (
    SELECT * FROM (
        SELECT *, CAST(changed_at AS DATE) AS day,
               row_number() OVER (PARTITION BY productid, CAST(changed_at AS DATE)
                                  ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM product_update)) WHERE rn = 1
), seq AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, day ORDER BY origin DESC) AS r2 FROM (
            SELECT productid AS product_id, DATE '2013-01-01' AS day, productprice AS price, 0 AS origin FROM product
            UNION ALL
            SELECT productid, day, productprice, 1 FROM daily)) WHERE r2 = 1
), starts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER w AS rn, lag(price) OVER w AS p_price
        FROM seq WINDOW w AS (PARTITION BY product_id ORDER BY day))
    WHERE rn = 1 OR price IS DISTINCT FROM p_price
)
SELECT product_id, day AS valid_from,
       COALESCE(lead(day) OVER (PARTITION BY product_id ORDER BY day) - 1, DATE '2030-01-01') AS valid_until, price
FROM starts
