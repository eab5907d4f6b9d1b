WITH streamed AS (
    SELECT DISTINCT ticker, CAST(date_trunc('month', date) AS DATE) AS month_date
    FROM flatten_bar_responses
    WHERE ticker IN (SELECT ticker FROM ticker_universe)
), compacted AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY ticker, date
            ORDER BY upload_d DESC NULLS LAST, volume DESC NULLS LAST, close DESC NULLS LAST,
                     open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, rn ASC NULLS LAST
        ) AS pick
        FROM streaming_bar_ingest
        WHERE ticker IS NOT NULL
    ) ranked WHERE pick = 1
), panel AS (
    SELECT ticker, date AS trading_date, NULLIF(open, 0) AS open_price, NULLIF(high, 0) AS high_price,
           NULLIF(low, 0) AS low_price, close AS close_price, CAST(round(volume) AS BIGINT) AS trading_volume
    FROM compacted
    WHERE date IS NOT NULL AND close > 0 AND NOT isnan(close)
), m AS (
    SELECT ticker, CAST(date_trunc('month', trading_date) AS DATE) AS month_date,
           first(open_price ORDER BY trading_date) AS month_open,
           MAX(high_price) AS month_high,
           MIN(low_price) AS month_low,
           last(close_price ORDER BY trading_date) AS month_close,
           CAST(SUM(trading_volume) AS BIGINT) AS month_volume,
           CAST(COUNT(*) AS BIGINT) AS trading_days
    FROM panel
    GROUP BY 1, 2
)
SELECT md5(m.ticker || '-' || CAST(m.month_date AS VARCHAR)) AS monthly_price_id,
       m.ticker, m.month_date, month_open, month_high, month_low, month_close, month_volume,
       (month_close - month_open) / NULLIF(month_open, 0) AS monthly_return,
       (month_high - month_low) / NULLIF(month_open, 0) AS monthly_price_range,
       trading_days
FROM m
JOIN streamed s ON s.ticker = m.ticker AND s.month_date = m.month_date
WHERE trading_days >= 15
