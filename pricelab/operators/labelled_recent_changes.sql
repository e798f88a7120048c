-- The 100 newest changes of catalogued keys with direction and percent labels.
WITH at_ts AS (
  SELECT sku, ean, "timestamp", max(price) AS rep FROM prices GROUP BY sku, ean, "timestamp"),
prev AS (
  SELECT sku, ean, "timestamp", lag(rep) OVER (PARTITION BY sku, ean ORDER BY "timestamp") AS old_price FROM at_ts),
ch AS (
  SELECT r.sku, r.ean, p.old_price, r.price AS new_price,
         CASE WHEN p.old_price = 0 THEN NULL
              ELSE (CAST(r.price AS DOUBLE) - CAST(p.old_price AS DOUBLE)) / CAST(p.old_price AS DOUBLE) * 100 END AS change_percent,
         r."timestamp"
  FROM prices r JOIN prev p ON r.sku = p.sku AND r.ean = p.ean AND r."timestamp" = p."timestamp"
  WHERE r.price IS NOT NULL AND p.old_price IS NOT NULL AND r.price <> p.old_price),
pr AS (SELECT sku, ean, any_value(name) AS name FROM products GROUP BY sku, ean),
top AS (
  SELECT ch.*, pr.name FROM ch JOIN pr ON ch.sku = pr.sku AND ch.ean = pr.ean
  ORDER BY ch."timestamp" DESC, ch.sku, ch.ean LIMIT 100)
SELECT sku, ean, CASE WHEN name IS NULL OR name = '' THEN '—' ELSE name END AS name,
       old_price, new_price, change_percent,
       CASE WHEN new_price > old_price THEN 'up' WHEN new_price < old_price THEN 'down' END AS dir,
       CASE WHEN change_percent IS NULL THEN NULL
            ELSE (CASE WHEN change_percent > 0 THEN '+' ELSE '' END)
                 || CAST(round(CAST(change_percent AS DECIMAL(38,18)), 2) AS DECIMAL(38,2)) || '%' END AS pct_label,
       "timestamp"
FROM top
