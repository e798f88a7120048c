-- Newest row per (sku, ean) by (timestamp, run_id), null run id lowest.
SELECT sku, ean, price, list_price, available, "timestamp", run_id
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sku, ean
    ORDER BY "timestamp" DESC, run_id DESC NULLS LAST,
             price DESC NULLS LAST, list_price DESC NULLS LAST, available DESC NULLS LAST) AS rn
  FROM prices)
WHERE rn = 1
