-- The 50 products with the highest 30-day cv at 2026-11-30 (null last, ties by key).
WITH v AS (
  SELECT sku, ean,
         CAST(round(stddev_samp(price), 6) AS DECIMAL(24,6)) AS stddev_price,
         CAST(CAST((2 * CAST(sum(price) * 1000000 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(24,6)) AS mean_price,
         CAST(CASE WHEN avg(price) = 0 THEN NULL ELSE round(stddev_samp(price) / avg(price), 6) END AS DECIMAL(24,6)) AS cv,
         count(*) AS sample_size
  FROM prices
  WHERE price IS NOT NULL AND "timestamp" >= TIMESTAMPTZ '2026-11-30 00:00:00+00' - INTERVAL 30 DAY
    AND "timestamp" <= TIMESTAMPTZ '2026-11-30 00:00:00+00'
  GROUP BY sku, ean HAVING count(*) >= 10),
p AS (SELECT sku, ean, any_value(name) AS name, any_value(brand) AS brand, any_value(url) AS url,
             any_value(image) AS image FROM products GROUP BY sku, ean)
SELECT v.sku, v.ean, p.name, p.brand, p.url, p.image, v.stddev_price, v.mean_price, v.cv, v.sample_size
FROM v JOIN p ON v.sku = p.sku AND v.ean = p.ean
ORDER BY v.cv DESC NULLS LAST, v.sku, v.ean
LIMIT 50
