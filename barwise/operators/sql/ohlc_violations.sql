SELECT *, CASE
              WHEN high < greatest(open, close) THEN 'high_below_body'
              WHEN low > least(open, close) THEN 'low_above_body'
              ELSE 'high_below_low'
          END AS violation
FROM price_history
WHERE open > 0 AND close > 0 AND high > 0 AND low > 0
  AND (high < greatest(open, close) OR low > least(open, close) OR high < low)
