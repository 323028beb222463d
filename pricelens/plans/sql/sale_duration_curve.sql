WITH episodes AS (
    SELECT category, ended_at,
           (coalesce(ended_at, (SELECT max(observed_at) FROM price_history))::DATE
            - started_at::DATE)::INT AS sale_days
    FROM ${sale_episodes}
    JOIN ${product_categories} USING (product_id)
), lengths AS (
    SELECT category, sale_days,
           (SELECT count(*) FROM episodes AS other
            WHERE other.category = e.category AND other.sale_days >= e.sale_days) AS at_risk,
           count(*) AS ended
    FROM episodes AS e
    WHERE ended_at IS NOT NULL
    GROUP BY category, sale_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY category ORDER BY sale_days) AS still_running
FROM lengths
