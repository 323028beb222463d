SELECT 'Watchlist Hit!' AS subject,
       string_agg('<li>' || line || '</li>', '' ORDER BY product_id, line) AS body_html,
       count(*) AS hits
FROM ${watchlist_lines}
HAVING count(*) > 0
