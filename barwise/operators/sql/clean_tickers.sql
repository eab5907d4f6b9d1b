SELECT
    ticker,
    COALESCE(company_name, 'Unknown') AS company_name,
    COALESCE(sector, 'Unknown') AS sector,
    COALESCE(industry, 'Unknown') AS industry,
    md5(ticker) AS ticker_id
FROM ticker_details
