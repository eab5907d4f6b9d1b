SELECT
    p.ticker, d.sector, d.industry, p.months_analyzed, p.high_vol_months, p.avg_volatility,
    p.volatility_of_volatility, p.high_vol_frequency, p.avg_monthly_return, p.avg_monthly_volume,
    p.avg_monthly_price_range, p.avg_sharpe_ratio, p.latest_volatility, p.latest_month,
    CASE
        WHEN p.high_vol_frequency >= 0.8 THEN 'Consistently High'
        WHEN p.high_vol_frequency >= 0.5 THEN 'Frequently High'
        WHEN p.high_vol_frequency >= 0.3 THEN 'Occasionally High'
        ELSE 'Rarely High'
    END AS volatility_consistency_category,
    CASE
        WHEN p.avg_sharpe_ratio > 0.5 THEN 'Good'
        WHEN p.avg_sharpe_ratio > 0 THEN 'Average'
        ELSE 'Poor'
    END AS risk_adjusted_performance
FROM (
    SELECT
        ticker,
        CAST(COUNT(*) AS BIGINT) AS months_analyzed,
        CAST(SUM(CASE WHEN volatility_percentile >= 0.9 THEN 1 ELSE 0 END) AS BIGINT) AS high_vol_months,
        AVG(daily_return_stddev) AS avg_volatility,
        STDDEV_SAMP(daily_return_stddev) AS volatility_of_volatility,
        SUM(CASE WHEN volatility_percentile >= 0.9 THEN 1 ELSE 0 END) / COUNT(*) AS high_vol_frequency,
        AVG(monthly_return) AS avg_monthly_return,
        AVG(month_volume) AS avg_monthly_volume,
        AVG(monthly_price_range) AS avg_monthly_price_range,
        AVG(sharpe_ratio) AS avg_sharpe_ratio,
        arg_max_null(daily_return_stddev, month_date) AS latest_volatility,
        MAX(month_date) AS latest_month
    FROM volatility_ranks
    GROUP BY ticker
    HAVING COUNT(*) >= 6
) p
LEFT JOIN clean_tickers d ON p.ticker = d.ticker
