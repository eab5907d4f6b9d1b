WITH per_key AS (
    SELECT ticker, date, COUNT(*) AS copies FROM price_history WHERE ticker IS NOT NULL GROUP BY ticker, date
)
SELECT
    (SELECT CAST(COUNT(*) AS BIGINT) FROM price_history) AS total_rows,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM price_history WHERE rn > 1) AS rows_rn_over_1,
    CAST(SUM(CASE WHEN copies > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeated_keys,
    CAST(SUM(copies) - COUNT(*) AS BIGINT) AS surplus_rows,
    (SELECT COUNT(*) FROM price_history WHERE rn > 1) = 0 AS passed
FROM per_key
