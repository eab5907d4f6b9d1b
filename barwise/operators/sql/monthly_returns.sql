SELECT
    md5(ticker || '-' || CAST(month_date AS VARCHAR)) AS monthly_return_id,
    ticker, month_date,
    CAST(year(month_date) AS INTEGER) AS year,
    CAST(month(month_date) AS INTEGER) AS month_number,
    (month_close - month_open) / NULLIF(month_open, 0) AS monthly_return,
    month_close / NULLIF(month_open, 0) - 1 AS monthly_return_alt,
    month_open, month_close, monthly_volume,
    monthly_volume / trading_days AS avg_daily_volume,
    trading_days
FROM (
    SELECT
        ticker,
        CAST(date_trunc('month', trading_date) AS DATE) AS month_date,
        first(open_price ORDER BY trading_date) AS month_open,
        last(close_price ORDER BY trading_date) AS month_close,
        CAST(SUM(trading_volume) AS BIGINT) AS monthly_volume,
        CAST(COUNT(*) AS BIGINT) AS trading_days
    FROM clean_daily_panel
    GROUP BY 1, 2
) m
WHERE trading_days >= 15
