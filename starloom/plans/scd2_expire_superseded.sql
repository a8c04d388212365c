-- uses: scd2_open_versions, product_dimension
WITH dim AS (
    SELECT product_id, product_type, product_name, valid_from, valid_until, status
    FROM product_dimension WHERE product_type = 'Sales' AND status = 'C'
    UNION ALL
    SELECT product_id, product_type, product_name, valid_from, valid_until, status FROM scd2_open_versions
), marked AS (SELECT *, max(valid_from) OVER (PARTITION BY product_id, product_type) AS latest FROM dim)
SELECT product_id, product_type, product_name, valid_from,
       CASE WHEN status = 'C' AND valid_from < latest THEN latest - 1 ELSE valid_until END AS valid_until,
       CASE WHEN status = 'C' AND valid_from < latest THEN 'N' ELSE status END AS status
FROM marked
