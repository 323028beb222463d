WITH spans AS (
    SELECT id, fetched_at, quantity - greatest(lead(quantity) OVER in_order, 0) AS sold,
           date_diff('microsecond', fetched_at, lead(fetched_at) OVER in_order) AS micros
    FROM ${stock_readings}
    WINDOW in_order AS (PARTITION BY location_id, id ORDER BY row_no)
    QUALIFY quantity > 0 AND sold >= 0 AND micros > 0
), sales AS (
    SELECT * FROM spans JOIN (SELECT DISTINCT * FROM product_items) ON item_id = id
), instants AS (
    SELECT product_id, observed_at, sale_price
    FROM ${history_steps}
    WHERE next_at IS DISTINCT FROM observed_at
)
SELECT sales.product_id, sale_price IS NOT NULL AS on_sale, count(*) AS intervals,
       sum(sold)::BIGINT AS units_sold, sum(micros) / 86400e6 AS location_days,
       units_sold / location_days AS units_per_day
FROM sales
ASOF LEFT JOIN instants ON instants.product_id = sales.product_id AND observed_at <= fetched_at
GROUP BY 1, 2
