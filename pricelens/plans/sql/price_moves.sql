-- The rows at which a positive effective price differs from the previous positive one.
SELECT *,
       lag(paid) OVER in_order AS old_paid,
       min(paid) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_low
FROM (SELECT DISTINCT * FROM ${history_with_discount} WHERE paid > 0)
WINDOW in_order AS (PARTITION BY product_id ORDER BY observed_at, run_id, seq)
QUALIFY paid <> old_paid
