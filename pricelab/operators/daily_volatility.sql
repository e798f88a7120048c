-- Volatility as computed at every midnight from 2026-07-02 to 2026-11-30 UTC.
WITH days AS (
  SELECT d FROM generate_series(TIMESTAMPTZ '2026-07-02 00:00:00+00', TIMESTAMPTZ '2026-11-30 00:00:00+00', INTERVAL 1 DAY) AS g(d))
SELECT sku, ean, CAST(w AS INTEGER) AS window_days,
       CAST(round(stddev_samp(price), 6) AS DECIMAL(24,6)) AS stddev_price,
       CAST(CAST((2 * CAST(sum(price) * 1000000 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(24,6)) AS mean_price,
       CAST(CASE WHEN avg(price) = 0 THEN NULL ELSE round(stddev_samp(price) / avg(price), 6) END AS DECIMAL(24,6)) AS cv,
       count(*) AS sample_size, d AS computed_at
FROM prices JOIN days ON "timestamp" <= d AND "timestamp" >= d - INTERVAL 90 DAY,
     (VALUES (7), (30), (90)) AS t(w)
WHERE price IS NOT NULL AND "timestamp" >= d - w * INTERVAL 1 DAY
GROUP BY sku, ean, w, d
HAVING count(*) >= 10
