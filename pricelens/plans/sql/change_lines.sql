WITH described AS (
    SELECT *,
           [if(state.sale IS NULL,
               coalesce('$' || state.price, 'n/a'),
               '<s>' || coalesce('$' || state.price, 'n/a') || '</s> <b>$' || state.sale || ' '
                     || coalesce(state.discount || '%', 'n/a') || '</b> off!')
            FOR state IN [{price: c_price, sale: c_sale_price, discount: c_discount},
                          {price: p_price, sale: p_sale_price, discount: p_discount}]] AS states
    FROM ${price_changes}
)
SELECT product_id, gouge_type,
       anchor || 'Currently ' || states[1] || ' Previously ' || states[2]
       || CASE gouge_type
          WHEN 1 THEN '<b style="color:red"> (Sale not better than previous price!) </b>'
          WHEN 2 THEN '<b style="color:red"> (Bumped price above previous price) </b>'
          ELSE '' END AS line
FROM described
JOIN ${product_anchors} USING (product_id)
