SELECT ticker, date, open, close, volume, high, low, rn, upload_d FROM price_history
