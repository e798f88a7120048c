-- Per run with rows: keys present, keys new in it, keys of the previous run missing from it.
WITH kr AS (SELECT DISTINCT sku, ean, run_id FROM prices WHERE run_id IS NOT NULL),
rr AS (
  SELECT run_id, row_number() OVER (ORDER BY coalesce(r."timestamp", s.seen_at), run_id) AS idx
  FROM (SELECT run_id, min("timestamp") AS seen_at FROM prices WHERE run_id IS NOT NULL GROUP BY run_id) s
  LEFT JOIN runs r ON r.id = s.run_id),
k AS (SELECT kr.sku, kr.ean, rr.idx FROM kr JOIN rr USING (run_id)),
firsts AS (SELECT sku, ean, min(idx) AS idx FROM k GROUP BY sku, ean)
SELECT rr.run_id,
       (SELECT count(*) FROM k WHERE k.idx = rr.idx) AS present,
       (SELECT count(*) FROM firsts f WHERE f.idx = rr.idx) AS new_keys,
       (SELECT count(*) FROM k p WHERE p.idx = rr.idx - 1
          AND NOT EXISTS (SELECT 1 FROM k c WHERE c.idx = rr.idx AND c.sku = p.sku AND c.ean = p.ean)) AS gone_keys
FROM rr
