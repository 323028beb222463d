WITH places AS (
    SELECT title AS name, location_id, sum(quantity) AS local_units
    FROM ${upsert_stock_levels}
    WHERE in_stock
    GROUP BY title, location_id
)
SELECT product_id, name, sale_price, discount, count(location_id) AS locations,
       coalesce(sum(local_units), 0)::BIGINT AS units,
       first(location_id ORDER BY local_units DESC, location_id) AS best_location_id
FROM ${top_deals}
LEFT JOIN places USING (name)
GROUP BY product_id, name, sale_price, discount
