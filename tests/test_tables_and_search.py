"""Worked cases for table upkeep, the run load, search and result paging, on rows built here."""

import datetime as dt
from decimal import Decimal as D

from pricelab import schemas
from pricelab.operators import catalog as cat
from pricelab.operators import search as se
from pricelab.plans.load import load_catalog_run
from pricelab.plans.warehouse import open_warehouse
from pricelab.session import scratch_folder

UTC = dt.timezone.utc
RUN1 = dt.datetime(2026, 11, 1, 3, 0, tzinfo=UTC)
RUN2 = dt.datetime(2026, 11, 1, 15, 0, tzinfo=UTC)


def sku_rows(spark, rows):
    """rows: (sku, ean, name, brand, price, categories)."""
    full = [(s, e, "p" + s, n, b, None, None, None if p is None else D(str(p)), None, True, c)
            for s, e, n, b, p, c in rows]
    return spark.createDataFrame(full, schemas.struct_type(schemas.SKU_ROWS))


def snapshot(spark, items, categories=("/A/",)):
    """items: (sku, ean, price); one product per item."""
    item_type = schemas.SNAPSHOT_ITEM
    rows = [(f"p{s}", f"Produto {s}", "Marca", f"https://shop.test/p{s}/p", list(categories),
             [(s, e, f"Produto {s}", None if p is None else D(str(p)), None, True, None)]) for s, e, p in items]
    return spark.createDataFrame(rows, f"product_id string, product_name string, brand string, url string, "
                                       f"categories array<string>, items array<{item_type}>")


def test_known_keys_only_touch_last_seen(spark):
    products = spark.createDataFrame(
        [("1", "a", "p1", "A", None, None, None, None, RUN1)], schemas.struct_type(schemas.PRODUCTS))
    new = sku_rows(spark, [("1", "a", "B", "X", 10, []), ("2", "a", "C", "Y", 5, [])])
    got = {r.sku: r for r in cat.upsert_products(products, new, RUN2).collect()}
    assert (got["1"].name, got["1"].brand, got["1"].first_seen) == ("A", None, None)
    assert got["1"].last_seen == RUN2.replace(tzinfo=None)
    assert got["2"].first_seen == got["2"].last_seen == RUN2.replace(tzinfo=None)


def test_new_paths_numbered_in_path_order_and_links_never_removed(spark):
    cats = spark.createDataFrame([(7, "/A/", "A", None, None)], schemas.struct_type(schemas.CATEGORIES))
    paths = cat.category_paths(spark.createDataFrame([(["/C/", "/B/", "/A/"],)], "categories array<string>"))
    got = {r.category_path: r.id for r in cat.upsert_categories(cats, paths).collect()}
    assert got == {"/A/": 7, "/B/": 8, "/C/": 9}
    bridge = spark.createDataFrame([("1", "a", 7), ("1", "a", 7)], schemas.struct_type(schemas.PRODUCT_CATEGORIES))
    moved = sku_rows(spark, [("1", "a", "n", "b", 1, ["/B/", "/unknown/"])])
    links = sorted(r.category_id for r in cat.link_product_categories(bridge, moved, cat.upsert_categories(cats, paths)).collect())
    assert links == [7, 8]


def test_register_run(spark):
    runs = spark.createDataFrame([(3, RUN1)], schemas.struct_type(schemas.RUNS))
    assert sorted(r.id for r in cat.register_run(runs, RUN2).collect()) == [3, 4]
    empty = spark.createDataFrame([], schemas.struct_type(schemas.RUNS))
    assert [r.id for r in cat.register_run(empty, RUN2).collect()] == [1]


def table_state(wh):
    out = {}
    for name in ("products", "categories", "product_categories", "latest_prices"):
        out[name] = sorted(map(repr, wh.current(name).collect()))
    for name in ("prices", "price_changes"):
        out[name] = sorted(map(repr, wh.facts(name).collect()))
    out["runs"] = sorted(map(repr, wh.committed_runs().collect()))
    return out


def test_load_twice_equals_load_once_and_changes_follow(spark):
    wh = open_warehouse(spark, None, scratch_folder(spark, "wh-test"))
    first = snapshot(spark, [("1", "a", 10), ("2", "b", None), ("3", None, 7)])
    run1, _, rows1 = load_catalog_run(wh, first, RUN1)
    assert run1 == 1 and rows1.count() == 3
    assert {r.ean for r in rows1.collect()} == {"a", "b", ""}
    second = snapshot(spark, [("1", "a", 12.5), ("2", "b", 4), ("3", None, 7)], categories=("/A/", "/B/"))
    run2, _, _ = load_catalog_run(wh, second, RUN2)
    once = table_state(wh)
    again, _, _ = load_catalog_run(wh, second, RUN2)
    assert again == run2 == 2 and table_state(wh) == once
    changes = [(r.sku, float(r.old_price), float(r.new_price), r.change_percent) for r in wh.facts("price_changes").collect()]
    assert changes == [("1", 10.0, 12.5, 25.0)]
    assert len(once["categories"]) == 2 and len(once["product_categories"]) == 6


def test_unfinished_run_is_invisible(spark):
    wh = open_warehouse(spark, None, scratch_folder(spark, "wh-test"))
    _, attempt, _ = load_catalog_run(wh, snapshot(spark, [("1", "a", 10)]), RUN1, commit=False)
    assert wh.facts("prices").count() == 0 and wh.committed_runs().count() == 0
    wh.commit_run(1, RUN1, attempt)
    assert wh.facts("prices").count() == 1


def catalog(spark, rows):
    """rows: (sku, ean, name, brand)."""
    return spark.createDataFrame([(s, e, "p", n, b, None, None, None, None) for s, e, n, b in rows],
                                 schemas.struct_type(schemas.PRODUCTS))


def test_search_rules(spark):
    products = catalog(spark, [
        ("10", "a", "Leite Integral de Vaca", "Boa"), ("9", "a", "Leite integral integral", "Boa"),
        ("11", "a", "Leite Desnatado", "Boa"), ("12", "a", "Café", "Leiteria"),
    ])
    prices = spark.createDataFrame([("10", "a", D("5"), None, True, RUN1, 1)], schemas.struct_type(schemas.PRICES))
    postings = se.build_search_index(products)
    def run(q, **kw):
        return se.search_products(postings, products, prices, q, **kw).collect()

    assert run("a") == [] and run("de") == [] and run("") == []
    keyed = run("integral LEITE")
    assert [r.sku for r in keyed] == ["10", "9"] and float(keyed[0].price) == 5.0 and keyed[1].price is None
    ranked = run("leite integral", order="rank")
    assert [r.sku for r in ranked] == ["9", "10"]
    # "9": leite tf 1 at 0, integral tf 2 at 1 -> (1/2 + 2/3) / 2 / (1 + 0)
    assert abs(ranked[0].rank - (0.5 + 2 / 3) / 2) < 1e-12


def test_browse_sorts_nulls_last_and_pages_are_disjoint(spark):
    hits = spark.createDataFrame(
        [(0, "1", "a", "x", D("5")), (1, "2", "a", "y", None), (2, "3", "a", "z", D("2"))],
        "position int, sku string, ean string, name string, price decimal(18,4)")
    asc = se.browse_results(hits, "price_asc").collect()
    desc = se.browse_results(hits, "price_desc").collect()
    assert [r.sku for r in asc] == ["3", "1", "2"] and [r.sku for r in desc] == ["1", "3", "2"]
    assert asc[2].label == "Indisponível" and asc[0].label == "R$ 2,00"
    pages = [se.browse_results(hits, "relevance", p, 2).collect() for p in (1, 2)]
    assert [r.sku for r in pages[0]] == ["1", "2"] and [r.sku for r in pages[1]] == ["3"]
    assert pages[0][0].has_more and not pages[1][0].has_more and pages[1][0].total == 3
