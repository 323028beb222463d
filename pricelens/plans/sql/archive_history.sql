WITH aged AS (
    SELECT *, observed_at < (SELECT max(observed_at)::DATE - 90 FROM price_history) AS is_old
    FROM price_history
)
SELECT * EXCLUDE (is_old), if(is_old AND rank() OVER newest_first > 1, 'archive', 'live') AS tier
FROM aged
WINDOW newest_first AS (
    PARTITION BY product_id, is_old ORDER BY observed_at DESC, run_id DESC, seq DESC)
