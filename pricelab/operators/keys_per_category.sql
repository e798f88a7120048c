-- Distinct keys linked to each category row.
WITH links AS (
  SELECT category_id, count(*) AS skus
  FROM (SELECT DISTINCT sku, ean, category_id FROM product_categories) GROUP BY category_id)
SELECT c.id AS category_id, c.category_path, c.level1, coalesce(l.skus, 0) AS skus
FROM categories c LEFT JOIN links l ON l.category_id = c.id
