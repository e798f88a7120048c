-- Every price change: a row against the largest price at the key's previous timestamp.
WITH at_ts AS (
  SELECT sku, ean, "timestamp", max(price) AS rep FROM prices GROUP BY sku, ean, "timestamp"),
prev AS (
  SELECT sku, ean, "timestamp", lag(rep) OVER (PARTITION BY sku, ean ORDER BY "timestamp") AS old_price
  FROM at_ts)
SELECT r.sku, r.ean, p.old_price, r.price AS new_price,
       CASE WHEN p.old_price = 0 THEN NULL
            ELSE (CAST(r.price AS DOUBLE) - CAST(p.old_price AS DOUBLE)) / CAST(p.old_price AS DOUBLE) * 100 END
         AS change_percent,
       r."timestamp", r.run_id
FROM prices r JOIN prev p ON r.sku = p.sku AND r.ean = p.ean AND r."timestamp" = p."timestamp"
WHERE r.price IS NOT NULL AND p.old_price IS NOT NULL AND r.price <> p.old_price
