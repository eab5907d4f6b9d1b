SELECT response_id, ticker, fetched_at, position - 1 AS position, element
FROM (
    SELECT response_id, ticker, fetched_at,
           unnest(json_extract(doc, '$.results[*]')) AS element,
           generate_subscripts(json_extract(doc, '$.results[*]'), 1) AS position
    FROM usable_responses
    WHERE json_type(doc, '$.results') = 'ARRAY'
) e
