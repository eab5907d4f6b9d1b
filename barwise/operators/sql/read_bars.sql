SELECT ticker, date, open, close, volume, high, low
FROM flatten_bar_responses
WHERE ticker IN (SELECT ticker FROM ticker_universe)
  AND date BETWEEN DATE '2025-01-27' AND DATE '2025-02-26'
