-- Products the latest run with prices did not see, with the number of runs with prices after their last sighting.
WITH loaded AS (
  SELECT "timestamp" AS t FROM runs WHERE id IN (SELECT run_id FROM prices WHERE run_id IS NOT NULL)),
seen AS (SELECT sku, ean, max(last_seen) AS last_seen FROM products GROUP BY sku, ean)
SELECT s.sku, s.ean, s.last_seen, count(l.t) AS missed_runs
FROM seen s LEFT JOIN loaded l ON s.last_seen IS NULL OR l.t > s.last_seen
GROUP BY s.sku, s.ean, s.last_seen
HAVING s.last_seen IS NULL OR count(l.t) > 0
