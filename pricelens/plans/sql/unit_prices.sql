WITH measured AS (
    SELECT product_id, split_part(category, '?', 1) AS category,
           regexp_extract(name, '(?:^|[^A-Za-z0-9.])([0-9]+(?:\.[0-9]+)?) *([mMcC]?[lL]|[oO][zZ])(?:$|[^A-Za-z0-9])',
                          ['amount', 'unit']) AS volume,
           regexp_extract(name, '(?:^|[^A-Za-z0-9.])([0-9]+(?:\.[0-9]+)?) *[pP](?:[aA][cC])?[kK](?:$|[^A-Za-z0-9])',
                          1) AS pack
    FROM products
), priced AS (
    SELECT product_id, category,
           nullif(TRY_CAST(volume.amount AS DOUBLE)
                  * CASE lower(volume.unit) WHEN 'ml' THEN 1 WHEN 'cl' THEN 10 WHEN 'l' THEN 1000
                                            ELSE 29.5735 END
                  * coalesce(TRY_CAST(pack AS DOUBLE), 1), 0) AS millilitres,
           paid AS effective_price,
           if(paid > 0, 1000 * paid / millilitres, NULL) AS price_per_litre
    FROM measured
    LEFT JOIN ${latest_rows} USING (product_id)
)
SELECT *,
       price_per_litre / quantile_disc(price_per_litre, 0.5) OVER (PARTITION BY category)
           AS versus_category
FROM priced
