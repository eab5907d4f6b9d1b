WITH latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY ticker, date
            ORDER BY fetched_at DESC, response_id DESC, volume DESC NULLS LAST, close DESC NULLS LAST,
                     open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST
        ) AS pick
        FROM flatten_bar_responses
    ) x WHERE pick = 1
)
SELECT h.ticker, h.date, h.close AS history_close, r.close AS response_close,
       h.volume AS history_volume, r.volume AS response_volume,
       CASE WHEN h.open IS NOT DISTINCT FROM r.open AND h.close IS NOT DISTINCT FROM r.close
                 AND h.high IS NOT DISTINCT FROM r.high AND h.low IS NOT DISTINCT FROM r.low
                 AND h.volume IS NOT DISTINCT FROM r.volume
            THEN 'match' ELSE 'differs' END AS status
FROM compact_history h
JOIN latest r ON r.ticker = h.ticker AND r.date = h.date
