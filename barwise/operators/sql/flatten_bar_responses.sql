WITH t AS (
    SELECT *, CAST(TRY_CAST(json_extract(element, '$.t') AS DOUBLE) AS BIGINT) AS ts
    FROM bar_elements
)
SELECT
    response_id, ticker,
    CAST(epoch_ms(ts) AS DATE) AS date,
    CASE WHEN json_extract(element, '$.o') IS NULL THEN 0.0 ELSE TRY_CAST(json_extract(element, '$.o') AS DOUBLE) END AS open,
    CASE WHEN json_extract(element, '$.c') IS NULL THEN 0.0 ELSE TRY_CAST(json_extract(element, '$.c') AS DOUBLE) END AS close,
    CASE WHEN json_extract(element, '$.v') IS NULL THEN 0.0 ELSE TRY_CAST(json_extract(element, '$.v') AS DOUBLE) END AS volume,
    CASE WHEN json_extract(element, '$.h') IS NULL THEN 0.0 ELSE TRY_CAST(json_extract(element, '$.h') AS DOUBLE) END AS high,
    CASE WHEN json_extract(element, '$.l') IS NULL THEN 0.0 ELSE TRY_CAST(json_extract(element, '$.l') AS DOUBLE) END AS low,
    fetched_at
FROM t
WHERE ts IS NOT NULL AND ts <> 0
