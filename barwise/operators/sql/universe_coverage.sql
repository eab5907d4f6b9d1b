WITH listed AS (SELECT DISTINCT ticker FROM ticker_universe),
stored AS (SELECT ticker, COUNT(*) AS n, MAX(date) AS last_date FROM price_history WHERE ticker IS NOT NULL GROUP BY ticker),
names AS (SELECT ticker FROM listed UNION SELECT ticker FROM stored)
SELECT n.ticker,
       n.ticker IN (SELECT ticker FROM listed) AS listed,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS history_rows,
       s.last_date,
       n.ticker IN (SELECT ticker FROM ticker_details) AS has_details
FROM names n LEFT JOIN stored s ON s.ticker = n.ticker
