SELECT request_id, position, requested_ids, location_id, fetched_at,
       TRY_CAST(regexp_extract(element ->> '$.id', '^[+-]?[0-9]+(\.0+)?$') AS BIGINT) AS id,
       element ->> '$.title' AS title,
       element ->> '$.offer' AS offer,
       TRY_CAST(element ->> '$.price' AS DECIMAL(12, 2)) AS price,
       TRY_CAST(regexp_extract(element ->> '$.quantity', '^[+-]?[0-9]+(\.0+)?$') AS BIGINT) AS quantity
FROM ${feed_elements}
