WITH RECURSIVE pairs AS (
    SELECT DISTINCT name, nullif(regexp_extract(link, '^[^?#]*'), '') AS link
    FROM (SELECT name, link FROM products UNION SELECT name, link FROM listings)
), reachable AS (
    SELECT DISTINCT name, name AS other FROM pairs
    UNION
    SELECT reachable.name, far.name
    FROM reachable
    JOIN pairs AS near ON near.name = reachable.other
    JOIN pairs AS far ON far.link = near.link
)
SELECT reachable.name, min(other) AS group_name, count(DISTINCT other) AS group_size,
       max(product_id) AS product_id
FROM reachable
LEFT JOIN products ON products.name = other
GROUP BY reachable.name
