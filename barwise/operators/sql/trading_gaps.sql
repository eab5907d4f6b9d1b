WITH days AS (
    SELECT day, ROW_NUMBER() OVER (ORDER BY day) AS idx
    FROM (SELECT DISTINCT trading_date AS day FROM clean_daily_panel) d
), present AS (
    SELECT p.ticker, d.idx FROM clean_daily_panel p JOIN days d ON d.day = p.trading_date
), steps AS (
    SELECT ticker, idx, LAG(idx) OVER (PARTITION BY ticker ORDER BY idx) AS prev_idx FROM present
)
SELECT s.ticker, a.day AS gap_start, b.day AS gap_end, CAST(s.idx - s.prev_idx - 1 AS BIGINT) AS missing_days
FROM steps s
JOIN days a ON a.idx = s.prev_idx + 1
JOIN days b ON b.idx = s.idx - 1
WHERE s.idx - s.prev_idx > 1
