SELECT ticker, date AS last_date, close, volume, fetched_at
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY ticker
        ORDER BY date DESC, fetched_at DESC, response_id DESC, volume DESC NULLS LAST, close DESC NULLS LAST,
                 open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST
    ) AS k
    FROM flatten_bar_responses
) t
WHERE k = 1
