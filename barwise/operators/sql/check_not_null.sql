SELECT * FROM price_history WHERE ticker IS NULL
