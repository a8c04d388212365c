-- uses: product_history_replay
SELECT product_id, count(*) AS num_versions FROM product_history_replay GROUP BY product_id HAVING count(*) > 1
