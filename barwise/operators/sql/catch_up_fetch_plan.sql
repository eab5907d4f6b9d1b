WITH u AS (SELECT DISTINCT ticker FROM ticker_universe),
last AS (SELECT ticker, MAX(date) AS last_loaded FROM price_history WHERE ticker IS NOT NULL GROUP BY ticker),
plan AS (
    SELECT u.ticker, l.last_loaded,
           COALESCE(CAST(l.last_loaded + INTERVAL 1 DAY AS DATE), DATE '2020-01-01') AS fetch_from,
           DATE '2025-02-27' AS fetch_to
    FROM u LEFT JOIN last l ON l.ticker = u.ticker
)
SELECT * FROM plan WHERE fetch_from <= fetch_to
