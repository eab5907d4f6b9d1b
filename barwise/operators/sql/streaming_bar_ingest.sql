WITH bars AS (
    SELECT * FROM flatten_bar_responses WHERE ticker IN (SELECT ticker FROM ticker_universe)
), latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY ticker, date
            ORDER BY fetched_at DESC, volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
                     high DESC NULLS LAST, low DESC NULLS LAST
        ) AS k
        FROM bars
    ) t WHERE k = 1
), kept AS (
    SELECT * FROM price_history h
    WHERE (h.rn <= 1 OR h.rn IS NULL)
      AND NOT EXISTS (SELECT 1 FROM latest b WHERE b.ticker = h.ticker AND b.date = h.date)
)
SELECT ticker, date, open, close, volume, high, low, rn, upload_d FROM kept
UNION ALL
SELECT ticker, date, open, close, volume, high, low, CAST(1 AS BIGINT) AS rn, CAST(fetched_at AS DATE) AS upload_d FROM latest
