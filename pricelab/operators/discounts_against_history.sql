-- Current discounts with the highest price asked in the 90 days before the key's latest row.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku, ean
      ORDER BY "timestamp" DESC, run_id DESC NULLS LAST, price DESC NULLS LAST,
               list_price DESC NULLS LAST, available DESC NULLS LAST) AS rn
    FROM prices) WHERE rn = 1),
discounts AS (
  SELECT p.sku, p.ean, p.name, l.price, l.list_price, l."timestamp" AS newest
  FROM products p JOIN latest l USING (sku, ean)
  WHERE l.price > 0 AND l.list_price > l.price),
earlier AS (
  SELECT l.sku, l.ean, max(r.price) AS top_price
  FROM latest l JOIN prices r USING (sku, ean)
  WHERE r."timestamp" < l."timestamp" AND r."timestamp" >= l."timestamp" - INTERVAL 2160 HOURS
  GROUP BY ALL)
SELECT d.sku, d.ean, d.name, d.price, d.list_price, e.top_price,
       CASE WHEN e.top_price <> 0
            THEN (CAST(e.top_price AS DOUBLE) - CAST(d.price AS DOUBLE)) / CAST(e.top_price AS DOUBLE) * 100 END AS real_pct,
       e.top_price >= d.list_price AS genuine
FROM discounts d LEFT JOIN earlier e USING (sku, ean)
