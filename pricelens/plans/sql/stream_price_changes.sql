SELECT seq, name, observed_at, price AS c_price, sale_price AS c_sale_price,
       lag(price) OVER in_order AS p_price, lag(sale_price) OVER in_order AS p_sale_price,
       CASE WHEN sale_price >= p_price THEN 1
            WHEN price > p_price AND sale_price IS NOT NULL THEN 2 END AS gouge_type
FROM (SELECT DISTINCT * FROM listings)
WINDOW in_order AS (PARTITION BY name ORDER BY observed_at, seq)
QUALIFY row_number() OVER in_order > 1
    AND (price IS DISTINCT FROM p_price OR sale_price IS DISTINCT FROM p_sale_price)
