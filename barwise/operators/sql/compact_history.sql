SELECT ticker, date, open, close, volume, high, low, rn, upload_d
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY ticker, date
        ORDER BY upload_d DESC NULLS LAST, volume DESC NULLS LAST, close DESC NULLS LAST,
                 open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, rn ASC NULLS LAST
    ) AS pick
    FROM price_history
    WHERE ticker IS NOT NULL
) ranked
WHERE pick = 1
