WITH numbered AS (
    SELECT ticker, month_date, is_high_volatility_month,
           ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY month_date)
         - ROW_NUMBER() OVER (PARTITION BY ticker, is_high_volatility_month ORDER BY month_date) AS island
    FROM volatility_timeseries
)
SELECT ticker, MIN(month_date) AS run_start, MAX(month_date) AS run_end, CAST(COUNT(*) AS BIGINT) AS run_months
FROM numbered
WHERE is_high_volatility_month = 1
GROUP BY ticker, island
