WITH audit AS (SELECT (SELECT COUNT(*) FROM price_history WHERE rn > 1) = 0 AS passed)
SELECT CAST(COUNT(*) AS BIGINT) AS rows_checked,
       CAST(SUM(CASE WHEN passed = false THEN 1 ELSE 0 END) AS BIGINT) AS false_cells,
       COUNT(*) > 0 AND SUM(CASE WHEN passed = false THEN 1 ELSE 0 END) = 0 AS passed
FROM audit
