"""Jobs that write one table of a run leave its other tables, and other runs, as they were."""

import os

import pytest

from pricelab import jobs
from pricelab.plans.warehouse import new_attempt, open_warehouse
from pricelab.session import scratch_folder

from .conftest import tables_dir

TABLES = ["prices", "price_changes", "products", "categories", "product_categories", "volatility_metrics"]
FIRST, SECOND = "2026-11-30 06:00:00", "2026-11-30 18:00:00"


@pytest.fixture
def root(spark):
    return scratch_folder(spark, "warehouse-test")


def counts(spark, root):
    wh = open_warehouse(spark, tables_dir("sf0.001"), root)
    return {t: (wh.facts(t) if t in TABLES[:2] else wh.current(t)).count() for t in TABLES}


def test_volatility_refresh_changes_metrics_only(spark, root):
    jobs.load_catalog_run(spark, tables_dir("sf0.001"), warehouse=root)
    before = counts(spark, root)
    jobs.refresh_volatility(spark, tables_dir("sf0.001"), warehouse=root)
    after = counts(spark, root)
    assert after.pop("volatility_metrics") > before.pop("volatility_metrics") == 0
    assert after == before


def test_a_load_stopped_after_its_opening_keeps_the_earlier_load(spark, root):
    jobs.load_catalog_run(spark, tables_dir("sf0.001"), warehouse=root)
    before = counts(spark, root)
    wh = open_warehouse(spark, tables_dir("sf0.001"), root)
    wh.commit_run(wh.next_run_id(FIRST), FIRST, new_attempt(), tables=[])
    assert counts(spark, root) == before


def test_appended_rows_are_visible_and_a_retry_replaces_them(spark, root):
    before = counts(spark, root)
    for _ in range(2):
        prices = jobs.append_prices(spark, tables_dir("sf0.001"), warehouse=root).count()
        jobs.append_price_changes(spark, tables_dir("sf0.001"), warehouse=root)
        after = counts(spark, root)
        assert after["prices"] == prices > before["prices"]
        assert after["price_changes"] > before["price_changes"]
    assert after["products"] == before["products"]


def test_old_stores_add_up_and_a_repeat_replaces_its_own(spark, root):
    before = counts(spark, root)["prices"]
    added = [jobs.upgrade_legacy_tables(spark, tables_dir("sf0.001"), root, source).count() for source in ("north", "south", "south")]
    assert counts(spark, root)["prices"] == before + added[0] + added[1]


def test_streamed_runs_stay_apart_and_old_input_is_not_loaded_again(spark, root):
    first = jobs.stream_ingest(spark, tables_dir("sf0.001"), FIRST, warehouse=root)
    second = jobs.stream_ingest(spark, tables_dir("sf0.001"), SECOND, warehouse=root)
    assert first.count() > 0 and second.count() == 0
    wh = open_warehouse(spark, tables_dir("sf0.001"), root)
    runs = {r.run_id: r["count"] for r in wh.facts("prices").groupBy("run_id").count().collect()}
    assert runs[first.first().run_id] == first.count()
    assert wh.next_run_id(FIRST) != wh.next_run_id(SECOND)


def test_a_snapshot_written_twice_reads_as_the_second(spark):
    path = os.path.join(scratch_folder(spark, "snapshot"), "catalog")
    once = jobs.write_catalog_json(spark, tables_dir("sf0.001"), path).count()
    assert jobs.write_catalog_json(spark, tables_dir("sf0.001"), path).count() == once
    assert jobs.read_catalog_json(spark, tables_dir("sf0.001"), path).count() == once
