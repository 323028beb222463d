WITH instants AS (
    SELECT product_id, observed_at, price AS stored_price
    FROM ${history_steps}
    WHERE next_at IS DISTINCT FROM observed_at
), items AS (
    SELECT request_id, position, product_id, price AS feed_price, fetched_at
    FROM ${parse_product_feed}
    LEFT JOIN ${name_index} ON name = title
)
SELECT request_id, position, items.product_id, feed_price, stored_price,
       CASE WHEN items.product_id IS NULL THEN 'unknown_product'
            WHEN feed_price IS NULL OR stored_price IS NULL THEN 'no_price'
            WHEN feed_price = stored_price THEN 'same'
            WHEN feed_price > stored_price THEN 'higher'
            ELSE 'lower' END AS verdict
FROM items
ASOF LEFT JOIN instants ON instants.product_id = items.product_id AND observed_at <= fetched_at
