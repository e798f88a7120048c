-- The old store's rows in the prices layout: blank ean for null, prices to 4 places, text times parsed as UTC.
SELECT sku, coalesce(ean, '') AS ean,
       CAST(price AS DECIMAL(18,4)) AS price, CAST(list_price AS DECIMAL(18,4)) AS list_price, available,
       coalesce(
         try_strptime(nullif(trim("timestamp"), ''), '%Y-%m-%d %H:%M:%S'),
         try_strptime(nullif(trim("timestamp"), ''), '%Y-%m-%d %H:%M:%S.%f'),
         try_strptime(nullif(trim("timestamp"), ''), '%Y-%m-%dT%H:%M:%S'),
         try_strptime(nullif(trim("timestamp"), ''), '%Y-%m-%dT%H:%M:%S.%f'),
         try_strptime(nullif(trim("timestamp"), ''), '%Y-%m-%dT%H:%M:%S%z'),
         try_strptime(nullif(trim("timestamp"), ''), '%Y-%m-%dT%H:%M:%S.%f%z'),
         try_strptime(nullif(trim("timestamp"), ''), '%d/%m/%Y %H:%M')) AT TIME ZONE 'UTC' AS "timestamp",
       CAST(NULL AS BIGINT) AS run_id
FROM legacy_prices
