SELECT DISTINCT product_id, name, link, coalesce(c_sale_price, c_price) AS price, price_point
FROM ${last_run_changes}
JOIN watchlist USING (name)
WHERE price < price_point AND (coalesce(p_sale_price, p_price) < price_point) IS NOT TRUE
