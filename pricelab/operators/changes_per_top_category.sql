-- Rises, cuts, changed keys and mean percent per level1 over the 30 days up to 2026-11-30.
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
  WHERE r.price IS NOT NULL AND p.old_price IS NOT NULL AND r.price <> p.old_price
    AND r."timestamp" >= TIMESTAMPTZ '2026-11-30 00:00:00+00' - INTERVAL 30 DAY
    AND r."timestamp" <= TIMESTAMPTZ '2026-11-30 00:00:00+00'),
kl AS (
  SELECT DISTINCT b.sku, b.ean, c.level1 FROM product_categories b JOIN categories c ON b.category_id = c.id)
SELECT kl.level1,
       count(*) FILTER (WHERE ch.new_price > ch.old_price) AS ups,
       count(*) FILTER (WHERE ch.new_price < ch.old_price) AS downs,
       count(DISTINCT (ch.sku, ch.ean)) AS keys,
       avg(ch.change_percent) AS mean_pct
FROM ch JOIN kl ON ch.sku = kl.sku AND ch.ean = kl.ean
GROUP BY kl.level1
