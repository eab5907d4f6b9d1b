WITH days AS (SELECT DISTINCT trading_date AS day FROM clean_daily_panel),
last AS (SELECT ticker, MAX(trading_date) AS last_date FROM clean_daily_panel GROUP BY ticker)
SELECT l.ticker, l.last_date, CAST((SELECT COUNT(*) FROM days WHERE day > l.last_date) AS BIGINT) AS market_days_missing
FROM last l
WHERE l.last_date < (SELECT MAX(day) FROM days)
