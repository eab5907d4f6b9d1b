SELECT upload_d,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT ticker) AS BIGINT) AS tickers,
       MIN(date) AS first_date, MAX(date) AS last_date,
       CAST(SUM(CASE WHEN rn > 1 THEN 1 ELSE 0 END) AS BIGINT) AS rows_rn_over_1,
       CAST(MAX(upload_d - date) AS INTEGER) AS max_lag_days
FROM price_history
GROUP BY upload_d
