WITH per AS (SELECT ticker, COUNT(*) AS listed FROM ticker_universe GROUP BY ticker),
reasons AS (
    SELECT ticker, 'repeated' AS reason, listed FROM per WHERE listed > 1
    UNION ALL
    SELECT ticker, 'case_or_space', listed FROM per WHERE ticker <> upper(trim(ticker))
    UNION ALL
    SELECT ticker, 'malformed', listed FROM per WHERE NOT regexp_full_match(upper(trim(ticker)), '[A-Z]{1,5}(\.[A-Z]{1,2})?')
)
SELECT ticker, reason, CAST(listed AS BIGINT) AS listed FROM reasons
