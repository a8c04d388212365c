-- uses: revenue_lines
SELECT * REPLACE (CAST(units_sold AS BIGINT) AS units_sold), revenue_type = 'Sales' AS loaded,
       CASE revenue_type WHEN 'Sales' THEN TIMESTAMP '2016-12-21 23:59:59' ELSE TIMESTAMP '2016-12-31 23:59:59' END AS loaded_at
FROM revenue_lines
