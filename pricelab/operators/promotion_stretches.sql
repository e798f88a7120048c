-- Stretches of successive telling timestamps at which a key sold below its list price.
WITH moments AS (
  SELECT sku, ean, "timestamp",
         bool_or(list_price > price) AS promo,
         min(CASE WHEN list_price > price THEN price END) AS lowest,
         max(CASE WHEN list_price > price
             THEN (CAST(list_price AS DOUBLE) - CAST(price AS DOUBLE)) / CAST(list_price AS DOUBLE) * 100 END) AS deepest
  FROM prices WHERE price > 0 AND list_price > 0 AND "timestamp" IS NOT NULL
  GROUP BY ALL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY sku, ean ORDER BY "timestamp")
            - row_number() OVER (PARTITION BY sku, ean, promo ORDER BY "timestamp") AS stretch,
         max("timestamp") OVER (PARTITION BY sku, ean) AS newest
  FROM moments)
SELECT sku, ean, min("timestamp") AS started, max("timestamp") AS last_seen, count(*) AS observations,
       min(lowest) AS lowest_price, max(deepest) AS deepest_pct, max("timestamp") = any_value(newest) AS ongoing
FROM placed WHERE promo GROUP BY sku, ean, stretch
