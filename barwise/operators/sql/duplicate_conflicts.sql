SELECT ticker, date,
       CAST(COUNT(*) AS BIGINT) AS copies,
       CAST(COUNT(DISTINCT {'o': open, 'c': close, 'h': high, 'l': low, 'v': volume}) AS BIGINT) AS versions,
       MIN(close) AS min_close, MAX(close) AS max_close,
       MIN(upload_d) AS first_upload, MAX(upload_d) AS last_upload
FROM price_history
WHERE ticker IS NOT NULL
GROUP BY ticker, date
HAVING COUNT(*) > 1 AND COUNT(DISTINCT {'o': open, 'c': close, 'h': high, 'l': low, 'v': volume}) > 1
