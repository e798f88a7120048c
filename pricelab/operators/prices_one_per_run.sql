-- One observation per (sku, ean, run_id, timestamp), the largest values kept.
SELECT sku, ean, price, list_price, available, "timestamp", run_id
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sku, ean, run_id, "timestamp"
    ORDER BY price DESC NULLS LAST, list_price DESC NULLS LAST, available DESC NULLS LAST) AS rn
  FROM prices)
WHERE rn = 1
