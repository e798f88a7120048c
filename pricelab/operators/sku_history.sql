-- Every observation of SKU 500001, oldest first.
SELECT ean, price, list_price, available, "timestamp"
FROM prices WHERE sku = '500001'
ORDER BY "timestamp", ean
