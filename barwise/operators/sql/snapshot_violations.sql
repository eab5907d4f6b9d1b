WITH s AS (
    SELECT ticker, c_date, start_date, price, len(price) AS n FROM rolling_history
), checks AS (
    SELECT ticker, 'empty' AS rule, CASE WHEN n = 0 THEN 1 ELSE 0 END AS violations FROM s
    UNION ALL
    SELECT ticker, 'too_many', CASE WHEN n > 7 THEN 1 ELSE 0 END FROM s
    UNION ALL
    SELECT ticker, 'not_newest_first',
           CASE WHEN n > 1 AND len(list_filter(range(1, n), lambda i: NOT (price[i].d > price[i + 1].d))) > 0 THEN 1 ELSE 0 END
    FROM s
    UNION ALL
    SELECT ticker, 'after_c_date', len(list_filter(price, lambda e: e.d > c_date)) FROM s
    UNION ALL
    SELECT ticker, 'before_start', len(list_filter(price, lambda e: e.d < start_date)) FROM s
    UNION ALL
    SELECT ticker, 'bad_open', len(list_filter(price, lambda e: e.open IS NULL OR e.open <= 0)) FROM s
    UNION ALL
    SELECT ticker, 'null_volume', len(list_filter(price, lambda e: e.volume IS NULL)) FROM s
)
SELECT ticker, rule, CAST(violations AS BIGINT) AS violations FROM checks WHERE violations > 0
