SELECT
    sector, industry,
    CAST(COUNT(*) AS BIGINT) AS tickers,
    CAST(SUM(CASE WHEN volatility_consistency_category IN ('Consistently High', 'Frequently High') THEN 1 ELSE 0 END) AS BIGINT) AS persistent_tickers,
    SUM(CASE WHEN volatility_consistency_category IN ('Consistently High', 'Frequently High') THEN 1 ELSE 0 END) / COUNT(*) AS persistent_share,
    AVG(high_vol_frequency) AS avg_high_vol_frequency,
    AVG(avg_volatility) AS avg_volatility,
    AVG(avg_sharpe_ratio) AS avg_sharpe_ratio
FROM stock_volatility_profile
GROUP BY sector, industry
