SELECT
    v.volatility_id, v.ticker, v.month_date, v.trading_days, v.avg_daily_return, v.daily_return_stddev,
    v.annualized_volatility, v.sharpe_ratio, v.max_daily_loss, v.max_daily_gain, v.daily_return_range,
    b.month_open, b.month_high, b.month_low, b.month_close, b.month_volume, b.monthly_return, b.monthly_price_range,
    CAST(RANK() OVER (PARTITION BY v.month_date ORDER BY v.daily_return_stddev DESC) AS INTEGER) AS volatility_rank,
    PERCENT_RANK() OVER (PARTITION BY v.month_date ORDER BY v.daily_return_stddev ASC) AS volatility_percentile,
    CASE
        WHEN PERCENT_RANK() OVER (PARTITION BY v.month_date ORDER BY v.daily_return_stddev ASC) >= 0.9 THEN 'Very High'
        WHEN PERCENT_RANK() OVER (PARTITION BY v.month_date ORDER BY v.daily_return_stddev ASC) >= 0.7 THEN 'High'
        WHEN PERCENT_RANK() OVER (PARTITION BY v.month_date ORDER BY v.daily_return_stddev ASC) >= 0.3 THEN 'Medium'
        WHEN PERCENT_RANK() OVER (PARTITION BY v.month_date ORDER BY v.daily_return_stddev ASC) >= 0.1 THEN 'Low'
        ELSE 'Very Low'
    END AS volatility_category
FROM monthly_volatility v
JOIN monthly_bars b ON v.ticker = b.ticker AND v.month_date = b.month_date
