"""Reference SQL (DuckDB) for the snapshot-derived jobs, with their default parameters.

The common part reads the landed responses, applies the reject rules and
extracts products exactly as the Spark jobs do; each constant then states one
job's result over the stored tables, for the test suite to compare with.
"""

BASE_URL = "https://loja.example"
RUN_TS = "TIMESTAMPTZ '2026-11-30 06:00:00+00'"

# Product documents of good responses, with their reject flags and extracted fields.
_DOCS = """
ok AS (
  SELECT page, requested_id, fetched_at, json_extract(body, '$.products') AS p
  FROM search_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.products') = 'ARRAY'),
el AS (
  SELECT page, requested_id, fetched_at, i, json_extract(p, '$[' || i || ']') AS doc
  FROM ok, LATERAL (SELECT unnest(generate_series(0, CAST(json_array_length(p) AS BIGINT) - 1)) AS i)),
docs AS (
  SELECT page, requested_id, fetched_at, CAST(i AS INTEGER) AS pos,
         json_extract_string(doc, '$.productId') AS product_id, doc,
         CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN json_extract(doc, '$.items[*]') END AS items
  FROM el WHERE json_type(doc) <> 'NULL'),
kept AS (
  SELECT * FROM docs
  WHERE NOT coalesce(json_type(doc, '$.items') = 'NULL', false)
    AND NOT coalesce(list_bool_or(list_transform(items, lambda x:
          coalesce(json_type(x, '$.sellers') = 'NULL', false)
          OR coalesce(json_type(x, '$.sellers') = 'ARRAY' AND json_array_length(x, '$.sellers') = 0, false)
          OR coalesce(json_type(x, '$.sellers[0].commertialOffer') = 'NULL', false)
          OR coalesce(json_type(x, '$.images') = 'NULL', false))), false)),
extracted AS (
  SELECT page, pos, fetched_at, requested_id, product_id,
         json_extract_string(doc, '$.productName') AS product_name,
         json_extract_string(doc, '$.brand') AS brand,
         '""" + BASE_URL + """/' || coalesce(json_extract_string(doc, '$.linkText'), 'None') || '/p' AS url,
         CASE WHEN json_type(doc, '$.categories') = 'ARRAY' THEN json_extract_string(doc, '$.categories[*]') END AS categories,
         items
  FROM kept),
"""

# The deduplicated snapshot of the paged listing: the greatest (page, pos, fetched_at) per product id.
_SNAPSHOT = _DOCS + """
listing AS (
  SELECT *, row_number() OVER (
    PARTITION BY product_id ORDER BY page DESC NULLS LAST, pos DESC, fetched_at DESC) AS rn
  FROM extracted WHERE page IS NOT NULL),
snapshot AS (SELECT * FROM listing WHERE rn = 1),
item_rows AS (
  SELECT s.product_id, s.product_name, s.brand, s.url, s.categories,
         json_extract_string(x, '$.itemId') AS sku,
         coalesce(json_extract_string(x, '$.ean'), '') AS ean,
         CAST(json_extract_string(x, '$.sellers[0].commertialOffer.Price') AS DECIMAL(18,4)) AS price,
         CAST(json_extract_string(x, '$.sellers[0].commertialOffer.ListPrice') AS DECIMAL(18,4)) AS list_price,
         CAST(json_extract_string(x, '$.sellers[0].commertialOffer.IsAvailable') AS BOOLEAN) AS available,
         json_extract_string(x, '$.images[0].imageUrl') AS image
  FROM snapshot s, LATERAL (SELECT unnest(s.items) AS x)),
sku_rows AS (
  SELECT sku, ean, product_id, name, brand, url, image, price, list_price, available, categories FROM (
    SELECT sku, ean, product_id, product_name AS name, brand, url, image, price, list_price, available, categories,
           row_number() OVER (
             PARTITION BY sku, ean
             ORDER BY product_id DESC NULLS LAST, product_name DESC NULLS LAST, brand DESC NULLS LAST,
                      url DESC NULLS LAST, image DESC NULLS LAST, price DESC NULLS LAST,
                      list_price DESC NULLS LAST, available DESC NULLS LAST) AS rn
    FROM item_rows WHERE sku IS NOT NULL AND sku <> '')
  WHERE rn = 1),
paths AS (
  SELECT DISTINCT category_path FROM (SELECT unnest(categories) AS category_path FROM snapshot)
  WHERE category_path IS NOT NULL),
split_paths AS (
  SELECT category_path, string_split(regexp_replace(category_path, '^/+|/+$', '', 'g'), '/') AS parts FROM paths),
new_run AS (SELECT coalesce(max(id), 0) + 1 AS run_id FROM runs),
"""

FLATTEN_SKUS_SQL = "WITH " + _SNAPSHOT.rstrip().rstrip(",") + """
SELECT * FROM sku_rows
"""

CATEGORY_PATHS_SQL = "WITH " + _SNAPSHOT.rstrip().rstrip(",") + """
SELECT category_path, parts[1] AS level1, parts[2] AS level2, parts[3] AS level3 FROM split_paths
"""

DEDUPE_PRODUCTS_SQL = "WITH " + _DOCS.rstrip().rstrip(",") + """
SELECT product_id, page, pos, product_name FROM (
  SELECT *, row_number() OVER (
    PARTITION BY product_id ORDER BY page DESC NULLS LAST, pos DESC, fetched_at DESC) AS rn
  FROM extracted)
WHERE rn = 1
"""

MATCH_REQUESTED_PRODUCTS_SQL = "WITH " + _DOCS.rstrip().rstrip(",") + """
SELECT requested_id, product_id, CAST(doc AS VARCHAR) AS doc FROM (
  SELECT *, row_number() OVER (PARTITION BY requested_id ORDER BY pos, fetched_at) AS rn
  FROM docs WHERE requested_id IS NOT NULL AND product_id = requested_id)
WHERE rn = 1
"""

NEW_RUN_PRICES_SQL = "WITH " + _SNAPSHOT.rstrip().rstrip(",") + """
SELECT sku, ean, price, list_price, available, """ + RUN_TS + """ AS "timestamp", (SELECT run_id FROM new_run) AS run_id
FROM sku_rows
"""

PRICES_WITH_NEW_RUN_SQL = "WITH " + _SNAPSHOT.rstrip().rstrip(",") + """
SELECT sku, ean, price, list_price, available, "timestamp", run_id FROM prices
WHERE run_id IS NULL OR run_id <> (SELECT run_id FROM new_run)
UNION ALL
SELECT sku, ean, price, list_price, available, """ + RUN_TS + """, (SELECT run_id FROM new_run) FROM sku_rows
"""

_LATEST_BEFORE_RUN = """
latest AS (
  SELECT sku, ean, price FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku, ean
      ORDER BY "timestamp" DESC, run_id DESC NULLS LAST, price DESC NULLS LAST,
               list_price DESC NULLS LAST, available DESC NULLS LAST) AS rn
    FROM prices WHERE run_id IS NULL OR run_id < (SELECT run_id FROM new_run))
  WHERE rn = 1)
"""

RUN_PRICE_CHANGES_SQL = "WITH " + _SNAPSHOT + _LATEST_BEFORE_RUN + """
SELECT n.sku, n.ean, l.price AS old_price, n.price AS new_price,
       CASE WHEN l.price = 0 THEN NULL
            ELSE (CAST(n.price AS DOUBLE) - CAST(l.price AS DOUBLE)) / CAST(l.price AS DOUBLE) * 100 END AS change_percent,
       """ + RUN_TS + """ AS "timestamp", (SELECT run_id FROM new_run) AS run_id
FROM sku_rows n JOIN latest l ON n.sku = l.sku AND n.ean = l.ean
WHERE n.price IS NOT NULL AND l.price IS NOT NULL AND n.price <> l.price
"""

CATEGORIES_WITH_NEW_PATHS_SQL = "WITH " + _SNAPSHOT.rstrip().rstrip(",") + """
SELECT id, category_path, level1, level2, level3 FROM categories
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM categories) + row_number() OVER (ORDER BY category_path),
       category_path, parts[1], parts[2], parts[3]
FROM split_paths WHERE category_path NOT IN (SELECT category_path FROM categories)
"""

PRODUCTS_MERGED_WITH_RUN_SQL = "WITH " + _SNAPSHOT.rstrip().rstrip(",") + """
SELECT p.sku, p.ean, p.product_id, p.name, p.brand, p.url, p.image, p.first_seen,
       CASE WHEN n.sku IS NOT NULL THEN """ + RUN_TS + """ ELSE p.last_seen END AS last_seen
FROM products p LEFT JOIN sku_rows n ON p.sku = n.sku AND p.ean = n.ean
UNION ALL
SELECT n.sku, n.ean, n.product_id, n.name, n.brand, n.url, n.image, """ + RUN_TS + """, """ + RUN_TS + """
FROM sku_rows n WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = n.sku AND p.ean = n.ean)
"""

LINKS_WITH_RUN_SQL = "WITH " + _SNAPSHOT + """
cats AS (
  SELECT id, category_path FROM categories
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM categories) + row_number() OVER (ORDER BY category_path), category_path
  FROM split_paths WHERE category_path NOT IN (SELECT category_path FROM categories))
SELECT DISTINCT sku, ean, category_id FROM (
  SELECT sku, ean, category_id FROM product_categories
  UNION ALL
  SELECT n.sku, n.ean, c.id FROM (SELECT sku, ean, unnest(categories) AS category_path FROM sku_rows) n
  JOIN cats c ON c.category_path = n.category_path)
"""

APPENDED_CHANGE_LOG_SQL = "WITH " + _SNAPSHOT + _LATEST_BEFORE_RUN + """,
at_ts AS (SELECT sku, ean, "timestamp", max(price) AS rep FROM prices GROUP BY sku, ean, "timestamp"),
prev AS (
  SELECT sku, ean, "timestamp", lag(rep) OVER (PARTITION BY sku, ean ORDER BY "timestamp") AS old_price FROM at_ts)
SELECT r.sku, r.ean, p.old_price, r.price AS new_price,
       CASE WHEN p.old_price = 0 THEN NULL
            ELSE (CAST(r.price AS DOUBLE) - CAST(p.old_price AS DOUBLE)) / CAST(p.old_price AS DOUBLE) * 100 END,
       r."timestamp", r.run_id
FROM prices r JOIN prev p ON r.sku = p.sku AND r.ean = p.ean AND r."timestamp" = p."timestamp"
WHERE r.price IS NOT NULL AND p.old_price IS NOT NULL AND r.price <> p.old_price
  AND (r.run_id IS NULL OR r.run_id <> (SELECT run_id FROM new_run))
UNION ALL
SELECT n.sku, n.ean, l.price, n.price,
       CASE WHEN l.price = 0 THEN NULL
            ELSE (CAST(n.price AS DOUBLE) - CAST(l.price AS DOUBLE)) / CAST(l.price AS DOUBLE) * 100 END,
       """ + RUN_TS + """, (SELECT run_id FROM new_run)
FROM sku_rows n JOIN latest l ON n.sku = l.sku AND n.ean = l.ean
WHERE n.price IS NOT NULL AND l.price IS NOT NULL AND n.price <> l.price
"""

SCHEDULED_RUN_VOLATILITY_SQL = "WITH " + _SNAPSHOT + """
all_prices AS (
  SELECT sku, ean, price, "timestamp" FROM prices
  UNION ALL
  SELECT sku, ean, price, """ + RUN_TS + """ FROM sku_rows)
SELECT sku, ean, CAST(w AS INTEGER) AS window_days,
       CAST(round(stddev_samp(price), 6) AS DECIMAL(24,6)) AS stddev_price,
       CAST(CAST((2 * CAST(sum(price) * 1000000 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0))
            * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(24,6)) AS mean_price,
       CAST(CASE WHEN avg(price) = 0 THEN NULL ELSE round(stddev_samp(price) / avg(price), 6) END AS DECIMAL(24,6)) AS cv,
       count(*) AS sample_size, """ + RUN_TS + """ AS computed_at
FROM all_prices, (VALUES (7), (30), (90)) AS t(w)
WHERE price IS NOT NULL AND "timestamp" >= """ + RUN_TS + """ - w * INTERVAL 1 DAY AND "timestamp" <= """ + RUN_TS + """
GROUP BY sku, ean, w
HAVING count(*) >= 10
"""
