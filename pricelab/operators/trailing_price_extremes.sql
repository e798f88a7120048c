-- Per key: low and high non-null price over the 90 days up to 2026-11-30, the latest price, and whether it is the low.
WITH span AS (
  SELECT sku, ean, min(price) AS low, max(price) AS high, count(*) AS samples
  FROM prices
  WHERE price IS NOT NULL AND "timestamp" >= TIMESTAMPTZ '2026-11-30 00:00:00+00' - INTERVAL 90 DAY
    AND "timestamp" <= TIMESTAMPTZ '2026-11-30 00:00:00+00'
  GROUP BY sku, ean),
latest AS (
  SELECT sku, ean, price FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku, ean
      ORDER BY "timestamp" DESC, run_id DESC NULLS LAST, price DESC NULLS LAST,
               list_price DESC NULLS LAST, available DESC NULLS LAST) AS rn
    FROM prices WHERE "timestamp" <= TIMESTAMPTZ '2026-11-30 00:00:00+00') WHERE rn = 1)
SELECT s.sku, s.ean, s.low, s.high, l.price AS current_price, coalesce(l.price = s.low, false) AS at_low, s.samples
FROM span s LEFT JOIN latest l ON s.sku = l.sku AND s.ean = l.ean
