-- Per run: distinct keys, price rows, null prices and price changes.
WITH at_ts AS (
  SELECT sku, ean, "timestamp", max(price) AS rep FROM prices GROUP BY sku, ean, "timestamp"),
prev AS (
  SELECT sku, ean, "timestamp", lag(rep) OVER (PARTITION BY sku, ean ORDER BY "timestamp") AS old_price FROM at_ts),
ch AS (
  SELECT r.run_id, count(*) AS changes
  FROM prices r JOIN prev p ON r.sku = p.sku AND r.ean = p.ean AND r."timestamp" = p."timestamp"
  WHERE r.price IS NOT NULL AND p.old_price IS NOT NULL AND r.price <> p.old_price
  GROUP BY r.run_id),
pr AS (
  SELECT run_id, count(DISTINCT (sku, ean)) AS skus, count(*) AS price_rows,
         count(*) FILTER (WHERE price IS NULL) AS null_prices
  FROM prices WHERE run_id IS NOT NULL GROUP BY run_id)
SELECT r.id AS run_id, r."timestamp", coalesce(pr.skus, 0) AS skus, coalesce(pr.price_rows, 0) AS price_rows,
       coalesce(pr.null_prices, 0) AS null_prices, coalesce(ch.changes, 0) AS changes
FROM runs r LEFT JOIN pr ON pr.run_id = r.id LEFT JOIN ch ON ch.run_id = r.id
