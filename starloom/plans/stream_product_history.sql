-- uses: product_history_replay
SELECT * FROM product_history_replay
