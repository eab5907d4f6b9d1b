SELECT sector AS value, CAST(COUNT(*) AS BIGINT) AS rows
FROM ticker_details
WHERE sector IS NOT NULL
  AND sector NOT IN ('Information Technology', 'Health Care', 'Financials', 'Industrials', 'Consumer Discretionary',
                     'Energy', 'Materials', 'Consumer Staples', 'Communication Services', 'Utilities', 'Real Estate')
GROUP BY sector
