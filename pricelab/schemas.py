"""Schemas of the stored tables, the landed inputs and the catalog snapshot.

All schemas are explicit: nothing is inferred from the data.  Money is
``DECIMAL(18,4)``; volatility measures are ``DECIMAL(24,6)``; instants are
``TIMESTAMP`` in UTC.  ``K`` in the docs means the key ``(sku, ean)``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

KEY = ["sku", "ean"]

MONEY = "decimal(18,4)"
MEASURE = "decimal(24,6)"

RUNS = "id bigint, timestamp timestamp"
CATEGORIES = "id bigint, category_path string, level1 string, level2 string, level3 string"
PRODUCTS = (
    "sku string, ean string, product_id string, name string, brand string, url string, "
    "image string, first_seen timestamp, last_seen timestamp"
)
PRICES = (
    "sku string, ean string, price decimal(18,4), list_price decimal(18,4), "
    "available boolean, timestamp timestamp, run_id bigint"
)
PRODUCT_CATEGORIES = "sku string, ean string, category_id bigint"
PRICE_CHANGES = (
    "sku string, ean string, old_price decimal(18,4), new_price decimal(18,4), "
    "change_percent double, timestamp timestamp, run_id bigint"
)
VOLATILITY_METRICS = (
    "sku string, ean string, window_days int, stddev_price decimal(24,6), "
    "mean_price decimal(24,6), cv decimal(24,6), sample_size bigint, computed_at timestamp"
)
LEGACY_PRICES = (
    "sku string, ean string, price double, list_price double, available boolean, timestamp string"
)

SEARCH_RESPONSES = "page int, requested_id string, status int, body string, fetched_at timestamp"
ARCHIVED_RESPONSES = "run_id bigint, page int, status int, body string, fetched_at timestamp"
SITEMAP_DOCS = "url string, body string"

# One element of the search response's ``products`` array, as the shop sends
# it.  Key case and the spelling ``commertialOffer`` are the shop's.  Fields
# whose values are objects of no fixed shape are kept as JSON text.
RAW_PRODUCT = (
    "productId string, productName string, brand string, brandId string, linkText string, "
    "categories array<string>, categoryIds array<string>, description string, "
    "metaTagDescription string, releaseDate string, clusterHighlights string, "
    "productClusters string, specificationGroups string, properties string, "
    "items array<struct<itemId: string, ean: string, referenceId: string, name: string, "
    "measurementUnit: string, unitMultiplier: double, "
    "images: array<struct<imageUrl: string>>, "
    "sellers: array<struct<sellerId: string, sellerName: string, "
    "commertialOffer: struct<Price: decimal(18,4), ListPrice: decimal(18,4), "
    "PriceWithoutDiscount: decimal(18,4), RewardValue: decimal(18,4), IsAvailable: boolean, "
    "AvailableQuantity: bigint, Installments: string>>>>>"
)

SNAPSHOT_ITEM = (
    "struct<sku:string,ean:string,name:string,price:decimal(18,4),list_price:decimal(18,4),"
    "available:boolean,image:string>"
)
SNAPSHOT = (
    "product_id string, product_name string, brand string, url string, "
    f"categories array<string>, items array<{SNAPSHOT_ITEM}>"
)

SKU_ROWS = (
    "sku string, ean string, product_id string, name string, brand string, url string, "
    "image string, price decimal(18,4), list_price decimal(18,4), available boolean, "
    "categories array<string>"
)


def struct_type(ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType``."""
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct_type(ddl).fields]
