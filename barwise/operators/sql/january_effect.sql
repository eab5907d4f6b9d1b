WITH jan AS (
    SELECT ticker, sector, industry, year, monthly_return AS january_return,
           volume_vs_12m_avg AS january_volume_ratio,
           LAG(monthly_return) OVER (PARTITION BY ticker ORDER BY year) AS prev_december_return,
           LEAD(monthly_return) OVER (PARTITION BY ticker ORDER BY year) AS next_february_return
    FROM seasonal_patterns
    WHERE month_number = 1
), rest AS (
    SELECT ticker, year, AVG(monthly_return) AS avg_r, STDDEV_SAMP(monthly_return) AS std_r
    FROM seasonal_patterns
    WHERE month_number <> 1
    GROUP BY ticker, year
), x AS (
    SELECT j.*, r.avg_r, r.std_r, j.january_return - r.avg_r AS excess
    FROM jan j LEFT JOIN rest r ON j.ticker = r.ticker AND j.year = r.year
)
SELECT
    md5(COALESCE(ticker, '_dbt_utils_surrogate_key_null_') || '-' || COALESCE(sector, '_dbt_utils_surrogate_key_null_') || '-' ||
        COALESCE(industry, '_dbt_utils_surrogate_key_null_') || '-' || CAST(year AS VARCHAR)) AS january_effect_id,
    ticker, sector, industry, year, january_return, january_volume_ratio,
    prev_december_return, next_february_return,
    avg_r AS avg_non_january_return, std_r AS std_non_january_return,
    excess AS january_excess_return,
    excess / NULLIF(std_r, 0) AS january_effect_zscore,
    CASE WHEN january_return > avg_r THEN 1 ELSE 0 END AS january_outperformed,
    CASE WHEN ABS(excess) > 2 * std_r THEN 'Strong' WHEN ABS(excess) > std_r THEN 'Moderate' ELSE 'Weak' END AS january_effect_strength
FROM x
