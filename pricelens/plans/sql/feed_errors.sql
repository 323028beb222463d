SELECT DISTINCT request_id, status_code, body, if(status_code = 200, 'bad_body', 'bad_status') AS reason
FROM feed_responses
WHERE status_code <> 200
   OR json_type(CASE WHEN json_valid(body) THEN body END, '$.products') IS DISTINCT FROM 'ARRAY'
