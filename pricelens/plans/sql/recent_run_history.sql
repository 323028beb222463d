SELECT *
FROM price_history
WHERE run_id IN (SELECT run_id FROM runs ORDER BY run_id DESC LIMIT 2)
