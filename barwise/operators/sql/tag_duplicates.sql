SELECT ticker, date, open, close, volume, high, low,
       CAST(ROW_NUMBER() OVER (
           PARTITION BY ticker, date
           ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
                    high DESC NULLS LAST, low DESC NULLS LAST
       ) AS BIGINT) AS rn,
       DATE '2025-02-26' AS upload_d
FROM read_bars
