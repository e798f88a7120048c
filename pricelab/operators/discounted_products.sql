-- Products whose latest list price exceeds their latest positive price.
WITH latest AS (
  SELECT sku, ean, price, list_price FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku, ean
      ORDER BY "timestamp" DESC, run_id DESC NULLS LAST, price DESC NULLS LAST,
               list_price DESC NULLS LAST, available DESC NULLS LAST) AS rn
    FROM prices) WHERE rn = 1)
SELECT p.sku, p.ean, p.name, l.price, l.list_price,
       (CAST(l.list_price AS DOUBLE) - CAST(l.price AS DOUBLE)) / CAST(l.list_price AS DOUBLE) * 100 AS discount_pct
FROM products p JOIN latest l ON p.sku = l.sku AND p.ean = l.ean
WHERE l.price IS NOT NULL AND l.price > 0 AND l.list_price > l.price
