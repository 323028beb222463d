WITH fields AS (
    SELECT fetched_at, field.key AS field, field.type
    FROM ${feed_elements}, json_each(element) AS field
    WHERE json_type(element) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY request_id, position, field.key ORDER BY field.id DESC) = 1
)
SELECT field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS item_count, min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM fields
GROUP BY 1, 2
