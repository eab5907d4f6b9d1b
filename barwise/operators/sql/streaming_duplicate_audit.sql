SELECT ticker, date,
       CAST(COUNT(*) AS BIGINT) AS bars,
       CAST(COUNT(DISTINCT response_id) AS BIGINT) AS responses,
       CAST(COUNT(DISTINCT close) AS BIGINT) AS closes,
       MIN(fetched_at) AS first_fetch,
       MAX(fetched_at) AS last_fetch
FROM flatten_bar_responses
GROUP BY ticker, date
HAVING COUNT(*) > 1
