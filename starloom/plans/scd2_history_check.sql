-- uses: product_history_replay
WITH marked AS (
    SELECT *, max(valid_until) OVER (PARTITION BY product_id ORDER BY valid_from, valid_until
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM product_history_replay
), per_member AS (
    SELECT product_id,
           count(*) FILTER (WHERE status = 'C') <> 1 AS one_current,
           bool_or(COALESCE(valid_from <= reach, false)) AS no_overlap,
           bool_or(COALESCE(valid_from > reach + 1, false)) AS no_gap,
           bool_or(valid_until < valid_from) AS ordered
    FROM marked GROUP BY product_id
)
SELECT 'one_current' AS rule, CAST(count(*) FILTER (WHERE one_current) AS BIGINT) AS violations FROM per_member
UNION ALL SELECT 'no_overlap', count(*) FILTER (WHERE no_overlap) FROM per_member
UNION ALL SELECT 'no_gap', count(*) FILTER (WHERE no_gap) FROM per_member
UNION ALL SELECT 'ordered', count(*) FILTER (WHERE ordered) FROM per_member
