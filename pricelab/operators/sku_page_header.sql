-- Last observation per SKU, list price shown only when set, non-zero and different from the price.
SELECT sku, ean, price,
       CASE WHEN list_price IS NOT NULL AND list_price <> 0 AND list_price IS DISTINCT FROM price
            THEN list_price END AS shown_list_price,
       coalesce(available, false) AS available, "timestamp"
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sku
    ORDER BY "timestamp" DESC, run_id DESC NULLS LAST, ean DESC, price DESC NULLS LAST,
             list_price DESC NULLS LAST, available DESC NULLS LAST) AS rn
  FROM prices)
WHERE rn = 1
