SELECT response_id, ticker, CAST(position AS INTEGER) AS position,
       CASE
           WHEN json_extract(element, '$.t') IS NULL THEN 't_absent'
           WHEN json_type(element, '$.t') = 'NULL' THEN 't_null'
           ELSE 't_zero'
       END AS reason
FROM bar_elements
WHERE json_extract(element, '$.t') IS NULL
   OR json_type(element, '$.t') = 'NULL'
   OR TRY_CAST(json_extract(element, '$.t') AS DOUBLE) = 0
