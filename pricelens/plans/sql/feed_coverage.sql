WITH answers AS (
    SELECT request_id, list(id) AS answered, list(id) FILTER (quantity > 0) AS stocked
    FROM ${parse_product_feed}
    GROUP BY request_id
), responses AS (
    SELECT location_id, fetched_at::DATE AS fetch_date, reason,
           list_distinct(if(reason IS NULL, requested_ids, [])) AS wanted,
           list_distinct(coalesce(answered, [])) AS given,
           list_distinct(coalesce(stocked, [])) AS available
    FROM (SELECT DISTINCT * FROM feed_responses)
    LEFT JOIN ${feed_errors} USING (request_id)
    LEFT JOIN answers USING (request_id)
)
SELECT location_id, fetch_date, count(*) AS requests, count(reason) AS failed,
       sum(len(wanted))::BIGINT AS asked,
       sum(len([id FOR id IN wanted IF NOT list_contains(given, id)]))::BIGINT AS missing,
       sum(len([id FOR id IN given IF NOT list_contains(wanted, id)]))::BIGINT AS unrequested,
       sum(len([id FOR id IN wanted IF list_contains(available, id)]))::BIGINT AS in_stock
FROM responses
GROUP BY location_id, fetch_date
