-- Values that break a key or reference rule of the stored tables.
SELECT 'products_key_null' AS rule, 'products' AS "table",
       coalesce(sku, '') || '|' || coalesce(ean, '') AS key, count(*) AS n
FROM products WHERE sku IS NULL OR ean IS NULL GROUP BY sku, ean
UNION ALL
SELECT 'products_key_dup', 'products', sku || '|' || ean, count(*) FROM products GROUP BY sku, ean HAVING count(*) > 1
UNION ALL
SELECT 'runs_id_dup', 'runs', CAST(id AS VARCHAR), count(*) FROM runs GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'category_path_dup', 'categories', category_path, count(*) FROM categories GROUP BY category_path HAVING count(*) > 1
UNION ALL
SELECT 'category_id_dup', 'categories', CAST(id AS VARCHAR), count(*) FROM categories GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'price_orphan', 'prices', coalesce(sku, '') || '|' || coalesce(ean, ''), count(*) FROM prices x
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = x.sku AND p.ean = x.ean) GROUP BY sku, ean
UNION ALL
SELECT 'link_orphan_key', 'product_categories', coalesce(sku, '') || '|' || coalesce(ean, ''), count(*) FROM product_categories x
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = x.sku AND p.ean = x.ean) GROUP BY sku, ean
UNION ALL
SELECT 'link_orphan_category', 'product_categories', CAST(category_id AS VARCHAR), count(*) FROM product_categories x
WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.id = x.category_id) GROUP BY category_id
UNION ALL
SELECT 'link_dup', 'product_categories', sku || '|' || ean || '|' || CAST(category_id AS VARCHAR), count(*)
FROM product_categories GROUP BY sku, ean, category_id HAVING count(*) > 1
