WITH m AS (
    SELECT r.*, d.sector, d.industry,
           AVG(r.monthly_volume) OVER (PARTITION BY r.ticker ORDER BY r.month_date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS vol_base,
           AVG(r.monthly_return) OVER (PARTITION BY r.ticker, r.month_number) AS avg_all,
           STDDEV_SAMP(r.monthly_return) OVER (PARTITION BY r.ticker, r.month_number) AS std_all,
           COUNT(*) OVER (PARTITION BY r.ticker, r.month_number) AS obs,
           COUNT(*) OVER (PARTITION BY r.ticker) AS total_months
    FROM monthly_returns r
    LEFT JOIN clean_tickers d ON r.ticker = d.ticker
)
SELECT
    md5(COALESCE(ticker, '_dbt_utils_surrogate_key_null_') || '-' || COALESCE(sector, '_dbt_utils_surrogate_key_null_') || '-' ||
        COALESCE(industry, '_dbt_utils_surrogate_key_null_') || '-' || CAST(year AS VARCHAR) || '-' || CAST(month_number AS VARCHAR)) AS seasonal_pattern_id,
    ticker, sector, industry, year, month_number, monthly_return,
    monthly_volume / NULLIF(vol_base, 0) AS volume_vs_12m_avg,
    avg_all AS avg_month_return_all_years,
    std_all AS std_month_return_all_years,
    CAST(obs AS BIGINT) AS month_observations,
    CAST(total_months AS BIGINT) AS total_months,
    (monthly_return - avg_all) / NULLIF(std_all, 0) AS month_return_zscore,
    CASE WHEN monthly_return > 0 THEN 1 ELSE 0 END AS is_positive_return
FROM m
WHERE total_months >= 24
