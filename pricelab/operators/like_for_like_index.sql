WITH seen AS (SELECT DISTINCT sku, ean, timestamp, price FROM prices WHERE price > 0),
monthly AS (
  SELECT sku, ean, CAST(date_trunc('month', timestamp) AS DATE) AS month, avg(CAST(price AS DOUBLE)) AS mean
  FROM seen GROUP BY ALL),
compared AS (
  SELECT b.sku, b.ean, b.month, ln(b.mean / a.mean) AS change
  FROM monthly a JOIN monthly b ON a.sku = b.sku AND a.ean = b.ean AND b.month = a.month + INTERVAL 1 MONTH),
members AS (
  SELECT DISTINCT l.sku, l.ean, c.id AS category_id, c.category_path
  FROM product_categories l JOIN categories c ON c.id = l.category_id
  UNION ALL SELECT DISTINCT sku, ean, NULL, NULL FROM monthly),
grouped AS (
  SELECT category_id, category_path, month, count(*) AS keys, avg(change) AS change
  FROM compared JOIN members USING (sku, ean) GROUP BY ALL)
SELECT category_id, category_path, month, keys, exp(change) AS ratio,
  100 * exp(sum(change) OVER (PARTITION BY category_id, category_path ORDER BY month)) AS index
FROM grouped
