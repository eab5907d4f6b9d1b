SELECT * FROM stock_volatility_profile
