-- The 50 deepest price cuts of catalogued keys in the 7 days up to 2026-11-30 00:00 UTC.
WITH at_ts AS (
  SELECT sku, ean, "timestamp", max(price) AS rep FROM prices GROUP BY sku, ean, "timestamp"),
prev AS (
  SELECT sku, ean, "timestamp", lag(rep) OVER (PARTITION BY sku, ean ORDER BY "timestamp") AS old_price FROM at_ts),
ch AS (
  SELECT r.sku, r.ean, p.old_price, r.price AS new_price,
         CASE WHEN p.old_price = 0 THEN NULL
              ELSE (CAST(r.price AS DOUBLE) - CAST(p.old_price AS DOUBLE)) / CAST(p.old_price AS DOUBLE) * 100 END AS change_percent,
         r."timestamp"
  FROM prices r JOIN prev p ON r.sku = p.sku AND r.ean = p.ean AND r."timestamp" = p."timestamp"
  WHERE r.price IS NOT NULL AND p.old_price IS NOT NULL AND r.price <> p.old_price),
pr AS (SELECT sku, ean, any_value(name) AS name FROM products GROUP BY sku, ean)
SELECT ch.sku, ch.ean, pr.name, ch.old_price, ch.new_price, ch.change_percent, ch."timestamp"
FROM ch JOIN pr ON ch.sku = pr.sku AND ch.ean = pr.ean
WHERE ch."timestamp" >= TIMESTAMPTZ '2026-11-30 00:00:00+00' - INTERVAL 7 DAY
  AND ch."timestamp" <= TIMESTAMPTZ '2026-11-30 00:00:00+00'
  AND ch.change_percent IS NOT NULL AND ch.change_percent < 0
ORDER BY ch.change_percent, ch."timestamp" DESC, ch.sku, ch.ean
LIMIT 50
