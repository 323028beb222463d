SELECT product_id, price_point,
       anchor || 'The price is below the price point of $' || price_point
              || ': It is now <b>$' || price || '</b>' AS line
FROM ${watchlist_hits}
JOIN ${product_anchors} USING (product_id)
