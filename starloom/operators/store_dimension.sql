SELECT CAST(row_number() OVER (ORDER BY s.storeid) AS BIGINT) AS store_key, s.storeid AS store_id,
       s.storezip AS store_zip, s.regionid AS region_id, r.regionname AS region_name,
       DATE '2013-01-01' AS valid_from, DATE '2030-01-01' AS valid_until, 'C' AS status
FROM store s LEFT JOIN store_region r ON s.regionid = r.regionid
