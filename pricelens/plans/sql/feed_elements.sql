-- Each element of the product array of each distinct readable response.
SELECT request_id, requested_ids, location_id, fetched_at,
       unnest(elements) AS element, generate_subscripts(elements, 1)::INT AS position
FROM (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.products[*]') AS elements
    FROM (SELECT DISTINCT * FROM feed_responses)
    WHERE request_id NOT IN (SELECT request_id FROM ${feed_errors})
)
