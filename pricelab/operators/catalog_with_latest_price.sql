-- Every product with price, list price and availability of its latest prices row.
WITH latest AS (
  SELECT sku, ean, price, list_price, available FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku, ean
      ORDER BY "timestamp" DESC, run_id DESC NULLS LAST, price DESC NULLS LAST,
               list_price DESC NULLS LAST, available DESC NULLS LAST) AS rn
    FROM prices) WHERE rn = 1)
SELECT p.sku, p.ean, p.name, p.brand, p.url, p.image, l.price, l.list_price, l.available
FROM products p LEFT JOIN latest l ON p.sku = l.sku AND p.ean = l.ean
