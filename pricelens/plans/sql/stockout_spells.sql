WITH readings AS ${stock_readings}, spells AS (
    SELECT location_id, id, min(fetched_at) AS out_at, max(row_no) + 1 AS row_no, count(*) AS checks
    FROM (
        SELECT *, row_no - row_number() OVER (PARTITION BY location_id, id ORDER BY row_no) AS island
        FROM readings
        WHERE quantity <= 0
    )
    GROUP BY location_id, id, island
)
SELECT location_id, id, row_number() OVER (PARTITION BY location_id, id ORDER BY row_no) AS spell_no,
       out_at, fetched_at AS back_at, quantity AS back_quantity, checks
FROM spells
LEFT JOIN readings USING (location_id, id, row_no)
