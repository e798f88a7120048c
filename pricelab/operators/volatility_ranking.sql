-- The 30-day volatility leaders numbered from 1, as a percent and as a share of the leader.
WITH v AS (
  SELECT sku, ean,
         CAST(CASE WHEN avg(price) = 0 THEN NULL ELSE round(stddev_samp(price) / avg(price), 6) END AS DECIMAL(24,6)) AS cv
  FROM prices
  WHERE price IS NOT NULL AND "timestamp" >= TIMESTAMPTZ '2026-11-30 00:00:00+00' - INTERVAL 30 DAY
    AND "timestamp" <= TIMESTAMPTZ '2026-11-30 00:00:00+00'
  GROUP BY sku, ean HAVING count(*) >= 10),
p AS (SELECT sku, ean, any_value(name) AS name FROM products GROUP BY sku, ean),
top AS (
  SELECT v.sku, v.ean, p.name, v.cv FROM v JOIN p ON v.sku = p.sku AND v.ean = p.ean
  ORDER BY v.cv DESC NULLS LAST, v.sku, v.ean LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY cv DESC NULLS LAST, sku, ean) AS INTEGER) AS position,
       sku, ean, name, cv,
       CAST(round(cv * 100, 2) AS DECIMAL(24,2)) AS cv_pct,
       CAST(CASE WHEN max(cv) OVER () > 0 AND cv IS NOT NULL
                 THEN round(CAST(cv AS DECIMAL(38,18)) / max(cv) OVER () * 100, 1) ELSE 0 END AS DECIMAL(24,1)) AS share
FROM top
