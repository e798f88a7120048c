"""Jobs over archived crawls, promotions and unit prices against plain Python readings of the same rules."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from pricelab import jobs
from pricelab.operators import crawls
from pricelab.operators.promotions import discount_check, promotion_periods
from pricelab.operators.unit_prices import pack_size, unit_prices

from .conftest import normalize, tables_dir
from .test_brute_force_documents import BASE, dec, rejected, table_rows

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def brute_crawls(scale):
    """Per crawl and product id, the document at its last place."""
    best = {}
    for run, page, status, body, fetched in table_rows(scale, "archived_responses", "run_id, page, status, body, fetched_at"):
        if page is None or status != 200 or body is None:
            continue
        try:
            products = json.loads(body)["products"]
        except (ValueError, KeyError, TypeError):
            continue
        for pos, product in enumerate(products or []):
            if product is None or rejected(product):
                continue
            key, order = (run, product.get("productId")), (page, pos, fetched)
            if key not in best or order > best[key][0]:
                best[key] = (order, product)
    return {key: product for key, (_, product) in best.items()}


def brute_offers(scale):
    """Per crawl and key, all offers of first sellers."""
    found = {}
    for (run, _), product in brute_crawls(scale).items():
        for item in product.get("items") or []:
            if item.get("itemId"):
                seller = (item.get("sellers") or [{}])[0]
                found.setdefault((run, item["itemId"], item.get("ean") or ""), []).append((seller.get("sellerId"), seller.get("commertialOffer") or {}))
    return found


@SCALES
def test_product_versions_equal_a_plain_version(spark, scale):
    last, expected = {}, {}
    for (run, pid), p in sorted(((k, p) for k, p in brute_crawls(scale).items() if k[1] is not None), key=lambda e: e[0][0]):
        link = p.get("linkText")
        details = (p.get("productName"), p.get("brand"), f"{BASE}/{'None' if link is None else link}/p", p.get("categories"))
        rows = expected.setdefault(pid, [])
        if not rows or last[pid] != details:
            rows.append([pid, len(rows) + 1, *details, run, run, False])
        rows[-1][7] = run
        last[pid] = details
    for rows in expected.values():
        rows[-1][-1] = True
    got = sorted(map(list, jobs.product_versions(spark, tables_dir(scale)).collect()), key=repr)
    assert got == sorted((r for rows in expected.values() for r in rows), key=repr)
    assert any(r[1] > 1 for r in got)


@SCALES
def test_stock_movements_equal_a_plain_version(spark, scale):
    series, unclear = {}, set()
    for (run, *key), offers in sorted(brute_offers(scale).items(), key=lambda e: e[0][0]):
        if len({(s, o.get("AvailableQuantity")) for s, o in offers}) > 1:
            unclear.add(tuple(key))
        if offers[0][1].get("AvailableQuantity") is not None:
            series.setdefault(tuple(key), []).append((offers[0][0], offers[0][1]["AvailableQuantity"]))
    expected = {}
    for key, seen in series.items():
        steps = [b - a for (s, a), (t, b) in zip(seen, seen[1:]) if s is not None and s == t]
        expected[key] = (len(seen), -sum(d for d in steps if d < 0), sum(d for d in steps if d > 0), seen[-1][1], sum(q == 0 for _, q in seen))
    got = {(r.sku, r.ean): tuple(r)[2:] for r in jobs.stock_movements(spark, tables_dir(scale)).collect()}
    assert got.keys() == expected.keys()
    assert {k: v for k, v in got.items() if k not in unclear} == {k: v for k, v in expected.items() if k not in unclear}


@SCALES
def test_installment_offers_equal_a_plain_version(spark, scale):
    offers = brute_offers(scale)
    newest = max(run for run, *_ in table_rows(scale, "archived_responses", "run_id") if run is not None)
    expected = {}
    for (run, *key), found in offers.items():
        if run != newest or len(found) > 1:
            continue
        price = dec(found[0][1].get("Price"))
        plans = [(p["NumberOfInstallments"], -dec(p["Value"]), p.get("InterestRate")) for p in found[0][1].get("Installments") or [] if p and p.get("NumberOfInstallments") is not None and p.get("Value") is not None]
        if not plans:
            continue
        free = max((p[:2] for p in plans if p[2] == 0), default=(None, None))
        top = max(p[:2] for p in plans)
        extra = float((top[0] * -top[1] - price) / price * 100) if price else None
        expected[tuple(key)] = (free[0], None if free[1] is None else -free[1], top[0], -top[1], extra)
    got = {(r.sku, r.ean): tuple(r)[2:] for r in jobs.installment_offers(spark, tables_dir(scale)).collect()}
    assert expected and all(got[key][:4] == row[:4] and got[key][4] == (None if row[4] is None else pytest.approx(row[4], abs=1e-9)) for key, row in expected.items())


def test_free_plans_need_a_stated_rate_of_zero(spark):
    # Made up for the test: a rate that is not given, two plans of one length, a plan without a value.
    plans = '[{"NumberOfInstallments":2,"Value":5.1,"InterestRate":0},{"NumberOfInstallments":2,"Value":5.0,"InterestRate":0},{"NumberOfInstallments":4,"Value":3,"InterestRate":null},{"NumberOfInstallments":9,"Value":null}]'
    df = spark.createDataFrame([("1", "", 10, plans), ("2", "", 0, "[]"), ("3", "", 0, None)], "sku string, ean string, p int, plans string").withColumn("price", F.col("p").cast("decimal(18,4)"))
    rows = crawls.installment_offers(df).collect()
    assert [tuple(map(normalize, r)) for r in rows] == [("1", "", 2, 5.0, 4, 3.0, 20.0)]


def test_pack_sizes(spark):
    names = {
        "Leite 1L": ("l", "1"), "Suco 6x1L": ("l", "6"), "Suco 6 X 200 ml": ("l", "1.2"), "Arroz 2,5kg": ("kg", "2.5"), "Sal 500G grosso": ("kg", "0.5"),
        "Kit 1kg + 200g": ("kg", "0.2"), "Tubo a1L": None, "Nota 1.5kg": None, "Fio 3gr": None, "Gás 12l2": None, "1,5x2l": None, "1,5 x 2l": ("l", "2"), "Sem medida": None, None: None, "x1L": None,
    }
    df = spark.createDataFrame([(n,) for n in names], "name string").select("name", *(c.alias(a) for c, a in zip(pack_size(F.col("name")), ("unit", "amount"))))
    assert {r.name: r.unit and (r.unit, r.amount) for r in df.collect()} == {n: v and (v[0], Decimal(v[1]).quantize(Decimal("0.000001"))) for n, v in names.items()}


@SCALES
def test_unit_prices_equal_a_plain_version(spark, scale):
    size = re.compile(r"(?<![^\W_])(?<![,.])(?:(\d+)\s*[xX]\s*)?(\d+(?:,\d+)?)\s*(kg|g|l|ml)(?![^\W_])", re.I)
    leaves = {i for i, level in table_rows(scale, "categories", "id, level3") if level is not None}
    links = set(table_rows(scale, "product_categories", "sku, ean, category_id"))
    rows = []
    for r in jobs.current_catalog(spark, tables_dir(scale)).collect():
        sizes = size.findall(r.name or "")
        if not sizes or not r.price or r.price <= 0:
            continue
        times, number, unit = sizes[-1]
        amount = Decimal(number.replace(",", ".")) * int(times or 1) / (1000 if unit.lower() in ("g", "ml") else 1)
        if amount > 0:
            per = (r.price / amount).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            rows.append((r.sku, r.ean, r.name, r.price, unit.lower()[-1].replace("g", "kg"), amount, per))
    linked = [(c, *row) for row in rows for s, e, c in links if (s, e) == row[:2] and c in leaves]
    expected = [(*row, 1 + sum(o[0] == row[0] and o[5] == row[5] and o[7] < row[7] for o in linked)) for row in linked]
    got = jobs.unit_prices(spark, tables_dir(scale)).collect()
    clean = lambda found: sorted((tuple(map(normalize, row)) for row in found), key=repr)
    assert clean(got) == clean(expected) and expected


def test_repeats_and_empty_tables_change_nothing(spark):
    prices, products = (jobs._t(spark, tables_dir(), name) for name in ("prices", "products"))
    some = prices.filter("sku < '500020'")
    assert promotion_periods(some.union(some)).exceptAll(promotion_periods(some)).isEmpty()
    assert discount_check(products, some.union(some)).exceptAll(discount_check(products, some)).isEmpty()
    none = prices.limit(0)
    assert promotion_periods(none).isEmpty() and discount_check(products, none).isEmpty()
    archived = jobs._t(spark, tables_dir(), "archived_responses").limit(0)
    assert crawls.stock_movements(crawls.crawl_offers(archived)).isEmpty()
