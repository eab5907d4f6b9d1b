WITH todays AS (
    SELECT response_id FROM bar_responses
    WHERE CAST(timezone('UTC', fetched_at) AS DATE) = DATE '2025-02-18'
), batch AS (
    SELECT ticker, date, open, close, volume, high, low
    FROM flatten_bar_responses
    WHERE response_id IN (SELECT response_id FROM todays)
      AND ticker IN (SELECT ticker FROM ticker_universe)
      AND date BETWEEN DATE '2025-02-18' AND DATE '2025-02-19'
), firsts AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY ticker, date
            ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
                     high DESC NULLS LAST, low DESC NULLS LAST
        ) AS k
        FROM batch
    ) t WHERE k = 1
), kept AS (
    SELECT * FROM price_history h
    WHERE (h.rn <= 1 OR h.rn IS NULL)
      AND NOT EXISTS (SELECT 1 FROM firsts b WHERE b.ticker = h.ticker AND b.date = h.date)
)
SELECT ticker, date, open, close, volume, high, low, rn, upload_d FROM kept
UNION ALL
SELECT ticker, date, open, close, volume, high, low, CAST(1 AS BIGINT) AS rn, DATE '2025-02-18' AS upload_d FROM firsts
