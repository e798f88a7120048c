-- The 20 products with the smallest (sku, ean).
SELECT sku, ean, name, brand, url, image FROM products ORDER BY sku, ean LIMIT 20
