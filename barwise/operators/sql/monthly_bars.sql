SELECT
    md5(ticker || '-' || CAST(month_date AS VARCHAR)) AS monthly_price_id,
    ticker, month_date, month_open, month_high, month_low, month_close, month_volume,
    (month_close - month_open) / NULLIF(month_open, 0) AS monthly_return,
    (month_high - month_low) / NULLIF(month_open, 0) AS monthly_price_range,
    trading_days
FROM (
    SELECT
        ticker,
        CAST(date_trunc('month', trading_date) AS DATE) AS month_date,
        first(open_price ORDER BY trading_date) AS month_open,
        MAX(high_price) AS month_high,
        MIN(low_price) AS month_low,
        last(close_price ORDER BY trading_date) AS month_close,
        CAST(SUM(trading_volume) AS BIGINT) AS month_volume,
        CAST(COUNT(*) AS BIGINT) AS trading_days
    FROM clean_daily_panel
    GROUP BY 1, 2
) m
WHERE trading_days >= 15
