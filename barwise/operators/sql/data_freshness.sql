SELECT 'price_history' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, MAX(date) AS newest_date, MAX(upload_d) AS newest_load
FROM price_history
UNION ALL
SELECT 'bar_responses', CAST(COUNT(*) AS BIGINT), MAX(CAST(timezone('UTC', fetched_at) AS DATE)), MAX(CAST(timezone('UTC', fetched_at) AS DATE))
FROM bar_responses
UNION ALL
SELECT 'rolling_history', CAST(COUNT(*) AS BIGINT), MAX(c_date), MAX(c_date)
FROM rolling_history
