WITH retracted AS (
    SELECT run_id FROM runs WHERE username <> 'pi'
), marked AS (
    SELECT *, old_run_id IN (FROM retracted) AS follows_retracted FROM ${history_steps}
), remaining AS (
    SELECT *
    FROM marked
    WHERE run_id NOT IN (FROM retracted)
    WINDOW in_order AS (PARTITION BY product_id ORDER BY row_no)
    QUALIFY follows_retracted IS NOT TRUE
         OR row_number() OVER in_order = 1
         OR price IS DISTINCT FROM lag(price) OVER in_order
         OR sale_price IS DISTINCT FROM lag(sale_price) OVER in_order
)
SELECT product_id, price, sale_price, run_id, observed_at, seq,
       if(first_run_id IN (FROM retracted), min(run_id) OVER (PARTITION BY product_id), first_run_id)
           AS first_run_id
FROM remaining
LEFT JOIN products USING (product_id)
