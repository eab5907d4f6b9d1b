SELECT response_id, ticker, timezone('UTC', fetched_at) AS fetched_at, CAST(body AS JSON) AS doc
FROM bar_responses
WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
