WITH rows AS (
    SELECT storeid, storezip, regionid, DATE '2013-01-01' AS day, NULL AS changed_at, NULL AS change_id FROM store
    UNION ALL
    SELECT storeid, storezip, regionid, greatest(CAST(changed_at AS DATE), DATE '2013-01-01'), changed_at, change_id FROM store_update
), by_day AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (PARTITION BY storeid, day ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
), opened AS (
    SELECT * FROM by_day
    WINDOW w AS (PARTITION BY storeid ORDER BY day)
    QUALIFY row_number() OVER w = 1 OR storezip IS DISTINCT FROM lag(storezip) OVER w OR regionid IS DISTINCT FROM lag(regionid) OVER w
)
SELECT storeid AS store_id, storezip AS store_zip, o.regionid AS region_id, regionname AS region_name, day AS valid_from,
       COALESCE(lead(day) OVER w - 1, DATE '2030-01-01') AS valid_until,
       CASE WHEN lead(day) OVER w IS NULL THEN 'C' ELSE 'N' END AS status
FROM opened o LEFT JOIN store_region r ON o.regionid = r.regionid WINDOW w AS (PARTITION BY storeid ORDER BY day)
