-- uses: product_dimension
WITH named AS (
    SELECT category_id, arg_max(category_name, (valid_from, category_name)) AS category_name
    FROM product_dimension GROUP BY category_id
)
SELECT CAST(row_number() OVER (ORDER BY category_id) AS BIGINT) AS category_key, category_id, category_name
FROM named
