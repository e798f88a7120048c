"""Document jobs over the stored tables against brute-force Python readings of the same rules."""

import json
import re
import xml.etree.ElementTree as ET
from decimal import Decimal

import duckdb
import pytest

from pricelab import jobs

from .conftest import tables_dir

NS = "{http://www.sitemaps.org/schemas/sitemap/0.9}"
BASE = "https://loja.example"


def table_rows(scale, name, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{tables_dir(scale)}/{name}.parquet'").fetchall()


def parse_xml(body):
    if not body:
        return None
    try:
        return ET.fromstring(body)
    except ET.ParseError:
        return None


def brute_sitemap_ids(scale):
    docs = dict(table_rows(scale, "sitemap_docs", "url, body"))
    listed = []
    for body in docs.values():
        root = parse_xml(body)
        if root is not None and root.tag == NS + "sitemapindex":
            listed += [loc.text.strip() for loc in root.iter(NS + "loc") if loc.text and "/sitemap/product-" in loc.text]
    ids = []
    for url in dict.fromkeys(listed):
        root = parse_xml(docs.get(url))
        if root is None or root.tag != NS + "urlset":
            continue
        locs = [u.find(NS + "loc") for u in root.findall(NS + "url")]
        if any(loc is None or not (loc.text or "").strip() for loc in locs):
            continue
        for loc in locs:
            m = re.search(r"-(\d+)/p$", loc.text.strip())
            if m:
                ids.append((url, m.group(1)))
    return sorted(listed), sorted(ids)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sitemaps_match_an_xml_parser(spark, scale):
    listed, ids = brute_sitemap_ids(scale)
    assert sorted(r.sitemap_url for r in jobs.list_product_sitemaps(spark, tables_dir(scale)).collect()) == listed
    got = sorted((r.sitemap_url, r.product_id) for r in jobs.sitemap_product_ids(spark, tables_dir(scale)).collect())
    assert got == ids
    assert sorted(r.product_id for r in jobs.distinct_product_ids(spark, tables_dir(scale)).collect()) == \
        sorted({i for _, i in ids})


def dec(value):
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


def rejected(product):
    if "items" in product and product["items"] is None:
        return True
    for item in product.get("items") or []:
        if "sellers" in item and (item["sellers"] is None or item["sellers"] == []):
            return True
        sellers = item.get("sellers") or []
        if sellers and "commertialOffer" in sellers[0] and sellers[0]["commertialOffer"] is None:
            return True
        if "images" in item and item["images"] is None:
            return True
    return False


def brute_snapshot(scale):
    best = {}
    for page, status, body, fetched in table_rows(scale, "search_responses", "page, status, body, fetched_at"):
        if page is None or status != 200 or body is None:
            continue
        try:
            products = json.loads(body)["products"]
        except (ValueError, KeyError, TypeError):
            continue
        if not isinstance(products, list):
            continue
        for pos, product in enumerate(products):
            if product is None or rejected(product):
                continue
            items = []
            for item in product.get("items") or []:
                offer = ((item.get("sellers") or [{}])[0] or {}).get("commertialOffer") or {}
                images = item.get("images") or []
                items.append((item.get("itemId"), item.get("ean"), item.get("name"), dec(offer.get("Price")),
                              dec(offer.get("ListPrice")), offer.get("IsAvailable"),
                              images[0].get("imageUrl") if images else None))
            link = product.get("linkText")
            row = (product.get("productId"), product.get("productName"), product.get("brand"),
                   f"{BASE}/{'None' if link is None else link}/p", product.get("categories"), items)
            order = (page, pos, fetched)
            pid = product.get("productId")
            if pid not in best or order > best[pid][0]:
                best[pid] = (order, row)
    return sorted((r for _, r in best.values()), key=repr)


def spark_snapshot(df):
    out = []
    for r in df.collect():
        items = [(i.sku, i.ean, i.name, i.price, i.list_price, i.available, i.image) for i in r["items"]]
        out.append((r.product_id, r.product_name, r.brand, r.url, r.categories, items))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_and_its_json_round_trips_match_a_json_reading(spark, scale):
    expected = brute_snapshot(scale)
    assert spark_snapshot(jobs.collect_catalog_snapshot(spark, tables_dir(scale))) == expected
    assert spark_snapshot(jobs.write_catalog_json(spark, tables_dir(scale))) == expected
    assert spark_snapshot(jobs.read_catalog_json(spark, tables_dir(scale))) == expected
    


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_distinct_keys_are_within_five_percent(spark, scale):
    exact = dict(duckdb.sql(
        f"SELECT run_id, count(DISTINCT (sku, ean)) FROM '{tables_dir(scale)}/prices.parquet' "
        "WHERE run_id IS NOT NULL GROUP BY run_id").fetchall())
    got = {r.run_id: r.skus_approx for r in jobs.approx_distinct_keys_per_run(spark, tables_dir(scale)).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approximate_quantiles_are_within_one_percent_of_rank(spark, duck):
    prices = duck.execute("""
        WITH latest AS (
          SELECT sku, ean, price FROM (
            SELECT *, row_number() OVER (PARTITION BY sku, ean ORDER BY "timestamp" DESC, run_id DESC NULLS LAST,
                                         price DESC NULLS LAST) AS rn FROM prices) WHERE rn = 1),
        kl AS (SELECT DISTINCT b.sku, b.ean, c.level1 FROM product_categories b JOIN categories c ON b.category_id = c.id)
        SELECT kl.level1, l.price FROM (SELECT DISTINCT sku, ean FROM products) p
        JOIN latest l USING (sku, ean) JOIN kl USING (sku, ean) WHERE l.price IS NOT NULL""").fetchall()
    by_level = {}
    for level, price in prices:
        by_level.setdefault(level, []).append(price)
    got = {r.level1: r for r in jobs.approx_category_price_quantiles(spark, tables_dir()).collect()}
    assert got.keys() == by_level.keys()
    for level, values in by_level.items():
        values.sort()
        n = len(values)
        assert got[level].n == n
        for q, value in ((0.5, got[level].p50), (0.9, got[level].p90)):
            lo = sum(1 for v in values if v < value)
            hi = sum(1 for v in values if v <= value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_full_extraction_matches_a_json_reading(spark):
    expected = []
    for page, requested, status, body in table_rows("sf0.01", "search_responses", "page, requested_id, status, body"):
        if status != 200 or body is None:
            continue
        try:
            products = json.loads(body)["products"]
        except (ValueError, KeyError, TypeError):
            continue
        for product in products if isinstance(products, list) else []:
            if product is None or rejected(product):
                continue
            items = []
            for item in product.get("items") or []:
                seller = (item.get("sellers") or [{}])[0] or {}
                offer = seller.get("commertialOffer") or {}
                items.append((item.get("itemId"), item.get("ean"), dec(offer.get("Price")), seller.get("sellerName"),
                              seller.get("sellerId"), offer.get("AvailableQuantity"), item.get("measurementUnit"),
                              item.get("unitMultiplier"), [i.get("imageUrl") for i in item.get("images") or []]))
            link = product.get("linkText")
            expected.append((product.get("productId"), product.get("brandId"), link,
                             f"{BASE}/{'None' if link is None else link}/p", product.get("description"),
                             product.get("releaseDate"), items, json.loads(json.dumps(product))))
    got = []
    for r in jobs.extract_products_full(spark, tables_dir("sf0.01")).collect():
        items = [(i.sku, i.ean, i.price, i.seller, i.seller_id, i.available_quantity, i.dimensions,
                  i.unit_multiplier, list(i.images)) for i in r["items"]]
        got.append((r.product_id, r.brand_id, r.link_text, r.url, r.description, r.release_date, items, json.loads(r.raw)))
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


def test_postings_match_a_python_tokenizer(spark):
    import regex

    from pricelab.functions.text import portuguese_stop_words

    stop = set(portuguese_stop_words())
    names = {}
    for sku, ean, name, brand in table_rows("sf0.01", "products", "sku, ean, name, brand"):
        names.setdefault((sku, ean), (name, brand))
    expected = {}
    for (sku, ean), (name, brand) in names.items():
        toks = regex.findall(r"[\p{L}\p{N}]+", (name or "").lower()) + regex.findall(r"[\p{L}\p{N}]+", (brand or "").lower())
        for pos, term in enumerate(toks):
            if term in stop:
                continue
            tf, first = expected.get((term, sku, ean), (0, pos))
            expected[(term, sku, ean)] = (tf + 1, min(first, pos))
    got = {(r.term, r.sku, r.ean): (r.tf, r.first_pos) for r in jobs.build_search_index(spark, tables_dir("sf0.01")).collect()}
    assert got == expected
