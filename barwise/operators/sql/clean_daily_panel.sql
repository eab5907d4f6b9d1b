SELECT
    md5(ticker || '-' || CAST(date AS VARCHAR)) AS row_id,
    ticker,
    date AS trading_date,
    NULLIF(open, 0) AS open_price,
    NULLIF(high, 0) AS high_price,
    NULLIF(low, 0) AS low_price,
    NULLIF(close, 0) AS close_price,
    CAST(round(volume) AS BIGINT) AS trading_volume,
    CAST(year(date) AS INTEGER) AS year,
    CAST(month(date) AS INTEGER) AS month,
    CAST(day(date) AS INTEGER) AS day,
    rn,
    upload_d AS upload_date
FROM compact_history
WHERE ticker IS NOT NULL AND date IS NOT NULL AND close > 0 AND NOT isnan(close)
