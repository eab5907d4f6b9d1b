SELECT
    md5(ticker || '-' || CAST(month_date AS VARCHAR)) AS monthly_metric_id,
    ticker, month_date, monthly_volume, avg_daily_volume, trading_days,
    month_open, month_close, month_high, month_low,
    (month_close - month_open) / NULLIF(month_open, 0) AS monthly_return,
    (month_high - month_low) / NULLIF(month_open, 0) AS monthly_price_range
FROM (
    SELECT
        ticker,
        CAST(date_trunc('month', trading_date) AS DATE) AS month_date,
        CAST(SUM(trading_volume) AS BIGINT) AS monthly_volume,
        AVG(trading_volume) AS avg_daily_volume,
        CAST(COUNT(*) AS BIGINT) AS trading_days,
        first(open_price ORDER BY trading_date) AS month_open,
        last(close_price ORDER BY trading_date) AS month_close,
        MAX(high_price) AS month_high,
        MIN(low_price) AS month_low
    FROM clean_daily_panel
    GROUP BY 1, 2
) m
WHERE trading_days >= 15
