WITH base AS (
    SELECT r.*, d.company_name, d.sector, d.industry,
           LAG(r.daily_return_stddev, 1) OVER w AS v1,
           LAG(r.daily_return_stddev, 3) OVER w AS v3,
           LAG(r.daily_return_stddev, 12) OVER w AS v12,
           CASE WHEN r.volatility_percentile >= 0.9 THEN 1 ELSE 0 END AS is_high,
           LAG(CASE WHEN r.volatility_percentile >= 0.9 THEN 1 ELSE 0 END) OVER w AS prev_high,
           AVG(r.daily_return_stddev) OVER (PARTITION BY d.sector, r.month_date) AS sector_avg
    FROM volatility_ranks r
    LEFT JOIN clean_tickers d ON r.ticker = d.ticker
    WINDOW w AS (PARTITION BY r.ticker ORDER BY r.month_date)
), changes AS (
    SELECT *,
           CASE WHEN v1 > 0 THEN (daily_return_stddev - v1) / v1 END AS mom,
           CASE WHEN v3 > 0 THEN (daily_return_stddev - v3) / v3 END AS m3,
           CASE WHEN v12 > 0 THEN (daily_return_stddev - v12) / v12 END AS yoy
    FROM base
)
SELECT
    md5(ticker || '-' || CAST(month_date AS VARCHAR)) AS volatility_timeseries_id,
    ticker, company_name, sector, industry, month_date,
    CAST(year(month_date) AS INTEGER) AS year,
    CAST(month(month_date) AS INTEGER) AS month_number,
    daily_return_stddev AS monthly_volatility, annualized_volatility, sharpe_ratio, monthly_return,
    month_volume, monthly_price_range, volatility_rank, volatility_percentile, volatility_category,
    mom AS volatility_mom_change, m3 AS volatility_3m_change, yoy AS volatility_yoy_change,
    daily_return_stddev / NULLIF(sector_avg, 0) AS relative_sector_volatility,
    CASE WHEN mom > 0.1 THEN 'Rising' WHEN mom < -0.1 THEN 'Falling' ELSE 'Stable' END AS volatility_trend,
    is_high AS is_high_volatility_month,
    CASE WHEN is_high = 1 AND prev_high = 1 THEN 1 ELSE 0 END AS is_consecutive_high_volatility
FROM changes
