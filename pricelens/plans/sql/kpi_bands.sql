SELECT *, CASE WHEN value >= 50 THEN 'green' WHEN value >= 25 THEN 'orange'
               WHEN value < 25 THEN 'red' END AS band
FROM (
    SELECT 'percent_discounted' AS metric, ${percent_discounted} AS value
    UNION ALL
    SELECT 'average_discount', ${average_discount}
)
