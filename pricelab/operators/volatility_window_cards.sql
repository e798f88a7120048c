-- Three cards (7, 30, 90 days) for every key with any volatility row at 2026-11-30.
WITH v AS (
  SELECT sku, ean, CAST(w AS INTEGER) AS window_days,
         CAST(round(stddev_samp(price), 6) AS DECIMAL(24,6)) AS stddev_price,
         CAST(CAST((2 * CAST(sum(price) * 1000000 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(24,6)) AS mean_price,
         CAST(CASE WHEN avg(price) = 0 THEN NULL ELSE round(stddev_samp(price) / avg(price), 6) END AS DECIMAL(24,6)) AS cv,
         count(*) AS sample_size
  FROM prices, (VALUES (7), (30), (90)) AS t(w)
  WHERE price IS NOT NULL
    AND "timestamp" >= TIMESTAMPTZ '2026-11-30 00:00:00+00' - w * INTERVAL 1 DAY
    AND "timestamp" <= TIMESTAMPTZ '2026-11-30 00:00:00+00'
  GROUP BY sku, ean, w HAVING count(*) >= 10),
k AS (SELECT DISTINCT sku, ean FROM v),
cards AS (SELECT sku, ean, CAST(w AS INTEGER) AS window_days FROM k, (VALUES (7), (30), (90)) AS t(w))
SELECT c.sku, c.ean, c.window_days, v.sample_size IS NOT NULL AS has_data,
       CAST(round(v.cv * 100, 2) AS DECIMAL(24,2)) AS cv_pct, v.mean_price, v.stddev_price, v.sample_size
FROM cards c LEFT JOIN v ON c.sku = v.sku AND c.ean = v.ean AND c.window_days = v.window_days
