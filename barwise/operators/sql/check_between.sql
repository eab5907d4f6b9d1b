SELECT * FROM price_history
WHERE close IS NOT NULL AND (close < 0 OR close > 1000000 OR isnan(close))
