-- Volatility rows of key (500001, 7891000005019) at 2026-11-30, by window.
SELECT CAST(w AS INTEGER) AS window_days,
       CAST(round(stddev_samp(price), 6) AS DECIMAL(24,6)) AS stddev_price,
       CAST(CAST((2 * CAST(sum(price) * 1000000 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(24,6)) AS mean_price,
       CAST(CASE WHEN avg(price) = 0 THEN NULL ELSE round(stddev_samp(price) / avg(price), 6) END AS DECIMAL(24,6)) AS cv,
       count(*) AS sample_size
FROM prices, (VALUES (7), (30), (90)) AS t(w)
WHERE sku = '500001' AND ean = '7891000005019' AND price IS NOT NULL
  AND "timestamp" >= TIMESTAMPTZ '2026-11-30 00:00:00+00' - w * INTERVAL 1 DAY
  AND "timestamp" <= TIMESTAMPTZ '2026-11-30 00:00:00+00'
GROUP BY w HAVING count(*) >= 10
ORDER BY window_days
