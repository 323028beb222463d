SELECT product_id, row_number() OVER (ORDER BY discount_raw DESC, product_id) AS line_no,
       anchor || '<s>$' || price || '</s> <b>$' || sale_price || ' '
              || round(discount_raw)::BIGINT || '%</b> off!' AS line
FROM ${latest_rows}
JOIN ${product_anchors} USING (product_id)
WHERE discount_raw > 25
