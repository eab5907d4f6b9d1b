SELECT response_id, ticker, timezone('UTC', fetched_at) AS fetched_at, http_status,
       CASE
           WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
           WHEN body IS NULL THEN 'null_body'
           ELSE 'unparseable'
       END AS reason
FROM bar_responses
WHERE http_status IS NULL OR http_status <> 200 OR body IS NULL
   OR NOT json_valid(body) OR json_type(CAST(body AS JSON)) <> 'OBJECT'
