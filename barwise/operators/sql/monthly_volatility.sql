SELECT
    md5(ticker || '-' || CAST(month_date AS VARCHAR)) AS volatility_id,
    ticker, month_date,
    CAST(COUNT(daily_return) AS BIGINT) AS trading_days,
    AVG(daily_return) AS avg_daily_return,
    STDDEV_SAMP(daily_return) AS daily_return_stddev,
    STDDEV_SAMP(daily_return) * SQRT(252) AS annualized_volatility,
    AVG(daily_return) / NULLIF(STDDEV_SAMP(daily_return), 0) AS sharpe_ratio,
    MIN(daily_return) AS max_daily_loss,
    MAX(daily_return) AS max_daily_gain,
    MAX(daily_return) - MIN(daily_return) AS daily_return_range
FROM daily_returns
GROUP BY ticker, month_date
HAVING COUNT(daily_return) >= 15
