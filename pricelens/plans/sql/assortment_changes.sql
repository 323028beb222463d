WITH captures AS (
    SELECT split_part(category, '?', 1) AS category, observed_at::DATE AS capture_date,
           list(DISTINCT name) AS names
    FROM listings
    GROUP BY 1, 2
), paired AS (
    SELECT *, lag(capture_date) OVER days AS previous_date,
           coalesce(lag(names) OVER days, []) AS previous_names
    FROM captures
    WINDOW days AS (PARTITION BY category ORDER BY capture_date)
)
SELECT category, capture_date, previous_date, len(names) AS listed,
       len(names) - len(list_intersect(names, previous_names)) AS added,
       len(previous_names) - len(list_intersect(names, previous_names)) AS removed
FROM paired
