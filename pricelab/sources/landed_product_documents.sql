-- Product documents of status-200 responses whose body is JSON with a products array, with page and position.
WITH ok AS (
  SELECT page, requested_id, json_extract(body, '$.products') AS p
  FROM search_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.products') = 'ARRAY'),
el AS (
  SELECT page, requested_id, i, json_extract(p, '$[' || i || ']') AS doc
  FROM ok, LATERAL (SELECT unnest(generate_series(0, CAST(json_array_length(p) AS BIGINT) - 1)) AS i))
SELECT page, requested_id, CAST(i AS INTEGER) AS pos, json_extract_string(doc, '$.productId') AS product_id,
       CAST(doc AS VARCHAR) AS doc
FROM el
WHERE json_type(doc) <> 'NULL'
