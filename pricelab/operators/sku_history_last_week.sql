-- SKU 500001 over the 7 days before 2026-11-30 00:00 UTC, labelled dd/MM in Sao Paulo time.
SELECT price, list_price, available, "timestamp",
       strftime(timezone('America/Sao_Paulo', "timestamp"), '%d/%m') AS label
FROM prices
WHERE sku = '500001' AND "timestamp" >= TIMESTAMPTZ '2026-11-30 00:00:00+00' - INTERVAL 7 DAY
ORDER BY "timestamp"
