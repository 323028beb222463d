-- The opening of every message line: the product's escaped name as a link, and its ID.
SELECT product_id, format('<a href="{}">{}</a> ({})<br>', safe[1], safe[2], product_id) AS anchor
FROM (
    SELECT product_id,
           [text.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                .replace('"', '&quot;').replace(chr(39), '&#x27;')
            FOR text IN [coalesce(link, ''), name]] AS safe
    FROM products
)
