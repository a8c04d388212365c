-- uses: core_fact
WITH baskets AS (SELECT DISTINCT tid, product_id FROM core_fact WHERE revenue_type = 'Sales'),
     single AS (SELECT product_id, count(*) AS receipts FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS num_receipts,
       any_value(x.receipts) AS receipts_a, any_value(y.receipts) AS receipts_b,
       count(*) * (SELECT count(DISTINCT tid) FROM baskets)::DOUBLE / (any_value(x.receipts) * any_value(y.receipts)) AS lift
FROM baskets a JOIN baskets b ON a.tid = b.tid AND a.product_id < b.product_id
JOIN single x ON x.product_id = a.product_id JOIN single y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
