SELECT seq, name, sale_price, observed_at,
       min(fetched_at) AS confirmed_at, count(DISTINCT location_id) AS locations
FROM ${listings_with_discount}
JOIN ${parse_product_feed}
  ON title = name AND fetched_at BETWEEN observed_at AND observed_at + INTERVAL 24 HOUR
WHERE discount_raw > 25 AND list_contains(requested_ids, id) AND quantity > 0
GROUP BY seq, name, sale_price, observed_at
