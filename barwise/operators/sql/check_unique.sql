SELECT row_id AS value, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM clean_prices
WHERE row_id IS NOT NULL
GROUP BY row_id
HAVING COUNT(*) > 1
