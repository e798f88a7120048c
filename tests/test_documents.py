"""Worked cases for landed responses, product documents, sitemaps and snapshot files.

Every response, product document and sitemap below is made up for the test.
"""

import json

from pricelab import schemas
from pricelab.operators import catalog as cat
from pricelab.operators import extract as ex
from pricelab.sources import responses, sitemaps

BASE = "https://shop.test"


def offer(price, list_price=None, available=True):
    return {"Price": price, "ListPrice": list_price if list_price is not None else price, "IsAvailable": available}


def item(sku, ean="789", sellers="default", images="default", name="Item"):
    it = {"itemId": sku, "ean": ean, "name": name}
    if sellers == "default":
        sellers = [{"sellerId": "1", "sellerName": "Shop", "commertialOffer": offer(10.0)}]
    if sellers != "absent":
        it["sellers"] = sellers
    if images == "default":
        images = [{"imageUrl": f"https://img.test/{sku}.jpg"}]
    if images != "absent":
        it["images"] = images
    return it


def product(pid, items, name="Produto", link="produto", categories=("/A/B/",)):
    doc = {"productId": pid, "productName": name, "brand": "Marca", "categories": list(categories), "items": items}
    if link is not None:
        doc["linkText"] = link
    return doc


def responses_df(spark, rows):
    """rows: (page, requested_id, status, body or dict)."""
    import datetime as dt

    out = []
    for i, (page, req, status, body) in enumerate(rows):
        text = json.dumps(body, ensure_ascii=False) if isinstance(body, dict) else body
        out.append((page, req, status, text, dt.datetime(2026, 11, 30, 3, 0, i)))
    return spark.createDataFrame(out, schemas.struct_type(schemas.SEARCH_RESPONSES))


def docs_of(spark, rows):
    return responses.read_search_responses(responses_df(spark, rows))


def test_failed_and_broken_responses_give_no_rows(spark):
    good = {"products": [product("1", [item("11")]), product("2", [item("21")])]}
    rows = [(0, None, 500, "<html>Erro</html>"), (1, None, 200, '{"products": [{"productId": "9"'),
            (2, None, 200, "{}"), (3, None, 200, None), (4, None, 429, good), (5, None, 200, good)]
    got = [(r.page, r.pos, r.product_id) for r in docs_of(spark, rows).orderBy("pos").collect()]
    assert got == [(5, 0, "1"), (5, 1, "2")]


def reasons(spark, products):
    docs = docs_of(spark, [(0, None, 200, {"products": products})])
    return {r.product_id: r.reason for r in ex.split_malformed(docs).collect()}


def test_reject_rules_and_absent_keys(spark):
    null_items = product("1", None)
    got = reasons(spark, [
        null_items,
        product("2", [item("21"), item("22", sellers=[])]),
        product("3", [item("31", sellers=None)]),
        product("4", [item("41", sellers=[{"sellerId": "1", "commertialOffer": None}])]),
        product("5", [item("51", images=None)]),
        product("6", [item("61", sellers="absent", images="absent")]),
        product("7", [item("71", images=[])]),
        {"productId": "8", "productName": "Sem itens"},
    ])
    assert got == {"1": "items_null", "2": "sellers_empty", "3": "sellers_empty", "4": "offer_null",
                   "5": "images_null", "6": None, "7": None, "8": None}


def test_first_seller_url_and_missing_image(spark):
    two_sellers = [{"sellerId": "1", "commertialOffer": offer(10.0)}, {"sellerId": "2", "commertialOffer": offer(8.0)}]
    docs = docs_of(spark, [(0, None, 200, {"products": [
        product("1", [item("11", sellers=two_sellers, images=[])], link=None),
        product("2", [item("21", sellers="absent")]),
    ]})])
    rows = {r.product_id: r for r in ex.extract_products(docs, BASE).collect()}
    first = rows["1"].items[0]
    assert float(first.price) == 10.0 and first.image is None
    assert rows["1"].url == "https://shop.test/None/p"
    assert rows["2"].items[0].price is None and rows["2"].url == "https://shop.test/produto/p"


def test_last_page_wins_and_null_ids_collapse(spark):
    rows = [(0, None, 200, {"products": [product("1", [item("11")], name="A"), {"productName": "x"}]}),
            (3, None, 200, {"products": [product("1", [item("11")], name="B"), {"productName": "y"}]})]
    extracted = ex.extract_products(docs_of(spark, rows), BASE)
    got = {r.product_id: r.product_name for r in ex.dedupe_products(extracted).collect()}
    assert got == {"1": "B", None: "y"}


def test_flatten_skips_empty_skus_and_blanks_null_ean(spark):
    rows = [(0, None, 200, {"products": [product("1", [item(None), item(""), item("13", ean=None)])]})]
    snapshot = ex.dedupe_products(ex.extract_products(docs_of(spark, rows), BASE)).select(
        *schemas.column_names(schemas.SNAPSHOT))
    got = [(r.sku, r.ean, r.name) for r in ex.flatten_skus(snapshot).collect()]
    assert got == [("13", "", "Produto")]


def test_category_levels(spark):
    snap = spark.createDataFrame(
        [(["/A/B/C/D/", "/A/", "/", "/A//C/", None],)], "categories array<string>")
    got = {r.category_path: (r.level1, r.level2, r.level3) for r in cat.category_paths(snap).collect()}
    assert got == {"/A/B/C/D/": ("A", "B", "C"), "/A/": ("A", None, None), "/": ("", None, None),
                   "/A//C/": ("A", "", "C")}


def test_requested_id_must_match_exactly(spark):
    rows = [(None, "12", 200, {"products": [product("120", [item("1")])]}),
            (None, "13", 200, {"products": [product("130", [item("1")]), product("13", [item("2")])]})]
    lookups = docs_of(spark, rows)
    got = [(r.requested_id, json.loads(r.doc)["productId"]) for r in responses.match_requested_products(lookups).collect()]
    assert got == [("13", "13")]


NS = 'xmlns="http://www.sitemaps.org/schemas/sitemap/0.9"'
IMG = 'xmlns:image="http://www.google.com/schemas/sitemap-image/1.1"'


def test_sitemaps(spark):
    index = (f'<?xml version="1.0"?><sitemapindex {NS}><sitemap><loc>https://shop.test/sitemap/product-0.xml</loc>'
             f'</sitemap><sitemap><loc>https://shop.test/sitemap/brand-0.xml</loc></sitemap>'
             f'<sitemap><loc>https://shop.test/sitemap/product-1.xml</loc></sitemap>'
             f'<sitemap><loc>https://shop.test/sitemap/product-2.xml</loc></sitemap></sitemapindex>')
    good = (f'<urlset {NS} {IMG}><url><loc>https://shop.test/arroz-5kg-123/p</loc><image:image>'
            f'<image:loc>https://img.test/x-77/p</image:loc></image:image></url>'
            f'<url><loc>https://shop.test/arroz/p</loc></url><url><loc>https://shop.test/arroz-124/p?x=1</loc></url>'
            f'<url><loc>https://shop.test/feijao-0125/P</loc></url><url><loc>https://shop.test/feijao-0126/p</loc></url></urlset>')
    empty_loc = f'<urlset {NS}><url><loc>https://shop.test/a-1/p</loc></url><url><loc></loc></url></urlset>'
    truncated = f'<urlset {NS}><url><loc>https://shop.test/a-2/p</loc></url><u'
    docs = spark.createDataFrame([
        ("https://shop.test/sitemap.xml", index),
        ("https://shop.test/sitemap/product-0.xml", good),
        ("https://shop.test/sitemap/product-1.xml", empty_loc),
        ("https://shop.test/sitemap/product-2.xml", truncated),
        ("https://shop.test/sitemap/brand-0.xml", f'<urlset {NS}><url><loc>https://shop.test/b-9/p</loc></url></urlset>'),
    ], schemas.struct_type(schemas.SITEMAP_DOCS))
    listed = sitemaps.list_product_sitemaps(docs)
    assert sorted(r.sitemap_url for r in listed.collect()) == [
        "https://shop.test/sitemap/product-0.xml", "https://shop.test/sitemap/product-1.xml",
        "https://shop.test/sitemap/product-2.xml"]
    ids = sorted(r.product_id for r in sitemaps.sitemap_product_ids(docs, listed).collect())
    assert ids == ["0126", "123"]


def snapshot_rows(spark):
    rows = [(0, None, 200, {"products": [
        product("1", [item("11", name="Pão de açúcar")], name="Pão", categories=("/Padaria/",)),
        product("2", [item("21", sellers="absent", images=[])], name=None, categories=()),
    ]})]
    snapshot = ex.dedupe_products(ex.extract_products(docs_of(spark, rows), BASE)).select(
        *schemas.column_names(schemas.SNAPSHOT))
    return snapshot


def test_legacy_timestamps_and_decimals(spark):
    import datetime as dt

    from pricelab.plans.load import upgrade_legacy_prices

    legacy = spark.createDataFrame([
        ("1", None, 1.23456, 2.0, True, "2026-06-03 15:05:04"),
        ("1", "e", 1.00005, None, None, " 2026-06-03T15:05:04.123456-03:00 "),
        ("1", "e", None, None, None, "03/06/2026 15:05"),
        ("1", "e", None, None, None, ""),
        ("1", "e", None, None, None, "ontem"),
    ], schemas.struct_type(schemas.LEGACY_PRICES))
    got = [(r.ean, r.price, r.timestamp, r.run_id) for r in upgrade_legacy_prices(legacy).collect()]
    assert [g[0] for g in got] == ["", "e", "e", "e", "e"]
    assert str(got[0][1]) == "1.2346" and str(got[1][1]) == "1.0001"
    assert got[0][2] == dt.datetime(2026, 6, 3, 15, 5, 4)
    assert got[1][2] == dt.datetime(2026, 6, 3, 18, 5, 4, 123456)
    assert got[2][2] == dt.datetime(2026, 6, 3, 15, 5)
    assert got[3][2] is None and got[4][2] is None and all(g[3] is None for g in got)


def test_old_tables_reach_the_current_layout(spark):
    import datetime as dt

    from pricelab.plans.legacy import upgrade_legacy_tables

    # Rows below are made up for the test: an old store without run ids or seen dates.
    old_products = spark.createDataFrame([("1", None, "10", "Pão", None, None, None)],
                                         "sku string, ean string, product_id string, name string, brand string, url string, image string")
    old_prices = spark.createDataFrame([("1", None, 9.99, None, True, "2026-06-01 03:05:00")],
                                       "sku string, ean string, price double, list_price double, available boolean, timestamp string")
    old_bridge = spark.createDataFrame([("1", "", 3), ("1", "", 3)], "sku string, ean string, category_id bigint")
    tables = upgrade_legacy_tables(spark, {"products": old_products, "prices": old_prices, "product_categories": old_bridge})
    product = tables["products"].collect()[0]
    assert product.ean == "" and product.first_seen is None and product.last_seen is None
    price = tables["prices"].collect()[0]
    assert price.timestamp == dt.datetime(2026, 6, 1, 3, 5) and price.run_id is None and str(price.price) == "9.9900"
    assert tables["product_categories"].count() == 1
    assert tables["runs"].count() == 0 and tables["categories"].columns == schemas.column_names(schemas.CATEGORIES)
