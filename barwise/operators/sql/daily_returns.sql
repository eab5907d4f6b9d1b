SELECT
    md5(ticker || '-' || CAST(trading_date AS VARCHAR)) AS return_id,
    ticker, trading_date, close_price, prev_close_price,
    (close_price - prev_close_price) / prev_close_price AS daily_return,
    CAST(year(trading_date) AS INTEGER) AS year,
    CAST(month(trading_date) AS INTEGER) AS month,
    CAST(date_trunc('month', trading_date) AS DATE) AS month_date
FROM (
    SELECT ticker, trading_date, close_price,
           LAG(close_price) OVER (PARTITION BY ticker ORDER BY trading_date) AS prev_close_price
    FROM clean_daily_panel
) lagged
WHERE prev_close_price IS NOT NULL
