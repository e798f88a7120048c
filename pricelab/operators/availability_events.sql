-- Out-of-stock and back-in-stock events per key (null availability is false).
WITH obs AS (
  SELECT sku, ean, "timestamp", run_id, coalesce(available, false) AS avail FROM prices),
at_ts AS (
  SELECT sku, ean, "timestamp", bool_or(avail) AS rep FROM obs GROUP BY sku, ean, "timestamp"),
prev AS (
  SELECT sku, ean, "timestamp", lag(rep) OVER (PARTITION BY sku, ean ORDER BY "timestamp") AS prev
  FROM at_ts)
SELECT o.sku, o.ean, CASE WHEN o.avail THEN 'back' ELSE 'out' END AS went, o."timestamp", o.run_id
FROM obs o JOIN prev p ON o.sku = p.sku AND o.ean = p.ean AND o."timestamp" = p."timestamp"
WHERE p.prev IS NOT NULL AND o.avail <> p.prev
