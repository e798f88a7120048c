-- Per level1 and midnight from 2026-07-02 to 2026-11-30 UTC: keys with a non-null current price and their median.
WITH days AS (
  SELECT d FROM generate_series(TIMESTAMPTZ '2026-07-02 00:00:00+00', TIMESTAMPTZ '2026-11-30 00:00:00+00', INTERVAL 1 DAY) AS g(d)),
cur AS (
  SELECT sku, ean, d, price FROM (
    SELECT p.sku, p.ean, days.d, p.price, row_number() OVER (
      PARTITION BY p.sku, p.ean, days.d
      ORDER BY p."timestamp" DESC, p.run_id DESC NULLS LAST, p.price DESC NULLS LAST) AS rn
    FROM prices p JOIN days ON p."timestamp" <= days.d)
  WHERE rn = 1 AND price IS NOT NULL),
kl AS (SELECT DISTINCT b.sku, b.ean, c.level1 FROM product_categories b JOIN categories c ON b.category_id = c.id)
SELECT kl.level1, cur.d AS day, count(*) AS n, median(CAST(cur.price AS DOUBLE)) AS median_price
FROM cur JOIN kl ON cur.sku = kl.sku AND cur.ean = kl.ean
GROUP BY kl.level1, cur.d
