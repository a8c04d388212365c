WITH rows AS (
    SELECT customerid, customername, customerzip, DATE '2013-01-01' AS day, NULL AS changed_at, NULL AS change_id FROM shopper
    UNION ALL
    SELECT customerid, customername, customerzip, greatest(CAST(changed_at AS DATE), DATE '2013-01-01'), changed_at, change_id
    FROM shopper_update
), by_day AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (PARTITION BY customerid, day ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
), opened AS (
    SELECT * FROM by_day
    WINDOW w AS (PARTITION BY customerid ORDER BY day)
    QUALIFY row_number() OVER w = 1 OR customername IS DISTINCT FROM lag(customername) OVER w
         OR customerzip IS DISTINCT FROM lag(customerzip) OVER w
)
SELECT customerid AS customer_id, customername AS customer_name, customerzip AS customer_zip, day AS valid_from,
       COALESCE(lead(day) OVER w - 1, DATE '2030-01-01') AS valid_until,
       CASE WHEN lead(day) OVER w IS NULL THEN 'C' ELSE 'N' END AS status
FROM opened WINDOW w AS (PARTITION BY customerid ORDER BY day)
