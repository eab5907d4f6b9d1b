SELECT r.month_date, r.ticker, r.volatility_rank, r.daily_return_stddev, r.annualized_volatility,
       r.monthly_return, d.sector
FROM volatility_ranks r
LEFT JOIN clean_tickers d ON r.ticker = d.ticker
WHERE r.volatility_rank <= 10
