-- Price rows and distinct keys of every run that has rows.
SELECT run_id, count(*) AS price_rows, count(DISTINCT (sku, ean)) AS skus
FROM prices WHERE run_id IS NOT NULL
GROUP BY run_id
