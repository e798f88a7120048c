-- Each key's latest row at or before 2026-10-01 00:00 UTC.
SELECT sku, ean, price, available, "timestamp"
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sku, ean
    ORDER BY "timestamp" DESC, run_id DESC NULLS LAST, price DESC NULLS LAST, available DESC NULLS LAST) AS rn
  FROM prices
  WHERE "timestamp" <= TIMESTAMPTZ '2026-10-01 00:00:00+00')
WHERE rn = 1
