WITH failures AS (
    SELECT *,
           fetched_at > lag(fetched_at) OVER (PARTITION BY location_id ORDER BY fetched_at)
                        + INTERVAL 15 MINUTE AS follows_gap
    FROM (SELECT DISTINCT * FROM feed_responses WHERE status_code <> 200)
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY location_id ORDER BY fetched_at) AS outage
    FROM failures
)
SELECT location_id, min(fetched_at) AS started_at, max(fetched_at) AS last_at,
       count(*) AS failures, count(*) FILTER (status_code = 429) AS throttled
FROM numbered
GROUP BY location_id, outage
