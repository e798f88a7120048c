-- Keys whose latest row in the 30 days up to 2026-11-30 has a price below the low of their earlier rows in that period.
WITH r AS (
  SELECT * FROM prices
  WHERE "timestamp" >= TIMESTAMPTZ '2026-11-30 00:00:00+00' - INTERVAL 30 DAY
    AND "timestamp" <= TIMESTAMPTZ '2026-11-30 00:00:00+00'),
obs AS (SELECT sku, ean, "timestamp", run_id, max(price) AS price, min(price) AS low_at FROM r GROUP BY sku, ean, "timestamp", run_id),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sku, ean ORDER BY "timestamp" DESC, run_id DESC NULLS LAST) AS rn FROM obs)
  WHERE rn = 1),
prior AS (
  SELECT l.sku, l.ean, min(a.low_at) AS previous_low
  FROM latest l JOIN obs a ON a.sku = l.sku AND a.ean = l.ean AND a."timestamp" < l."timestamp"
  GROUP BY l.sku, l.ean)
SELECT l.sku, l.ean, l.price, p.previous_low,
       CASE WHEN p.previous_low <> 0
            THEN (CAST(l.price AS DOUBLE) - CAST(p.previous_low AS DOUBLE)) / CAST(p.previous_low AS DOUBLE) * 100 END
         AS below_low_pct,
       l."timestamp", l.run_id
FROM latest l JOIN prior p ON p.sku = l.sku AND p.ean = l.ean
WHERE l.price IS NOT NULL AND p.previous_low IS NOT NULL AND l.price < p.previous_low
