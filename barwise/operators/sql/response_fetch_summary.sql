WITH per AS (
    SELECT r.response_id, r.ticker, CAST(timezone('UTC', r.fetched_at) AS DATE) AS fetch_date,
           j.response_id IS NOT NULL AS rejected,
           COALESCE(b.bars, 0) AS bars
    FROM bar_responses r
    LEFT JOIN response_rejects j ON j.response_id = r.response_id
    LEFT JOIN (SELECT response_id, COUNT(*) AS bars FROM flatten_bar_responses GROUP BY response_id) b
           ON b.response_id = r.response_id
)
SELECT fetch_date,
       CAST(COUNT(*) AS BIGINT) AS responses,
       CAST(SUM(CASE WHEN rejected THEN 1 ELSE 0 END) AS BIGINT) AS rejected,
       CAST(SUM(CASE WHEN NOT rejected AND bars = 0 THEN 1 ELSE 0 END) AS BIGINT) AS empty,
       CAST(SUM(bars) AS BIGINT) AS bars,
       CAST(COUNT(DISTINCT ticker) AS BIGINT) AS tickers
FROM per
GROUP BY fetch_date
