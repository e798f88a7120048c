-- Volatility of 2026-11-23 replaced per (key, window) by that of 2026-11-30 where it exists.
WITH m AS (
  SELECT sku, ean, CAST(w AS INTEGER) AS window_days, d AS computed_at,
         CAST(round(stddev_samp(price), 6) AS DECIMAL(24,6)) AS stddev_price,
         CAST(CAST((2 * CAST(sum(price) * 1000000 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(24,6)) AS mean_price,
         CAST(CASE WHEN avg(price) = 0 THEN NULL ELSE round(stddev_samp(price) / avg(price), 6) END AS DECIMAL(24,6)) AS cv,
         count(*) AS sample_size
  FROM prices, (VALUES (7), (30), (90)) AS t(w),
       (VALUES (TIMESTAMPTZ '2026-11-23 00:00:00+00'), (TIMESTAMPTZ '2026-11-30 00:00:00+00')) AS a(d)
  WHERE price IS NOT NULL AND "timestamp" >= d - w * INTERVAL 1 DAY AND "timestamp" <= d
  GROUP BY sku, ean, w, d
  HAVING count(*) >= 10),
fresh AS (SELECT * FROM m WHERE computed_at = TIMESTAMPTZ '2026-11-30 00:00:00+00'),
old AS (SELECT * FROM m WHERE computed_at = TIMESTAMPTZ '2026-11-23 00:00:00+00')
SELECT sku, ean, window_days, stddev_price, mean_price, cv, sample_size, computed_at FROM fresh
UNION ALL
SELECT sku, ean, window_days, stddev_price, mean_price, cv, sample_size, computed_at FROM old o
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.sku = o.sku AND f.ean = o.ean AND f.window_days = o.window_days)
