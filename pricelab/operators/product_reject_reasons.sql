-- Each landed product document with ok and the first failing reject rule (items null; an item's
-- sellers null or empty; its first seller's offer null; its images null). Absent keys are fine.
WITH ok AS (
  SELECT page, requested_id, json_extract(body, '$.products') AS p
  FROM search_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.products') = 'ARRAY'),
el AS (
  SELECT page, i, json_extract(p, '$[' || i || ']') AS doc
  FROM ok, LATERAL (SELECT unnest(generate_series(0, CAST(json_array_length(p) AS BIGINT) - 1)) AS i)),
docs AS (
  SELECT page, CAST(i AS INTEGER) AS pos, json_extract_string(doc, '$.productId') AS product_id, doc,
         CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN json_extract(doc, '$.items[*]') END AS items
  FROM el WHERE json_type(doc) <> 'NULL'),
chk AS (
  SELECT page, pos, product_id,
    coalesce(json_type(doc, '$.items') = 'NULL', false) AS items_null,
    coalesce(list_bool_or(list_transform(items, lambda x:
      coalesce(json_type(x, '$.sellers') = 'NULL', false)
      OR coalesce(json_type(x, '$.sellers') = 'ARRAY' AND json_array_length(x, '$.sellers') = 0, false))), false) AS sellers_bad,
    coalesce(list_bool_or(list_transform(items, lambda x:
      coalesce(json_type(x, '$.sellers[0].commertialOffer') = 'NULL', false))), false) AS offer_bad,
    coalesce(list_bool_or(list_transform(items, lambda x: coalesce(json_type(x, '$.images') = 'NULL', false))), false) AS images_bad
  FROM docs)
SELECT page, pos, product_id,
       NOT (items_null OR sellers_bad OR offer_bad OR images_bad) AS ok,
       CASE WHEN items_null THEN 'items_null' WHEN sellers_bad THEN 'sellers_empty'
            WHEN offer_bad THEN 'offer_null' WHEN images_bad THEN 'images_null' END AS reason
FROM chk
