"""Physical-plan checks: no Python in the read jobs, one scan for the refresh, no global windows.

A window without a partition key runs in a single task; it is allowed only
over rows already cut to a fixed size (a top-k or a page of results) or over
small per-load sets (the runs table, the new category paths of one crawl).
"""

import pytest

from pricelab import jobs

from .conftest import tables_dir

READ_JOBS = [
    "latest_prices", "price_as_of", "backfill_price_changes", "replay_runs_changes", "dedupe_prices_per_run",
    "availability_changes", "price_history", "history_window", "product_summary", "compute_volatility",
    "upsert_volatility", "volatility_backfill_daily", "top_volatility", "sku_volatility", "volatility_cards",
    "current_catalog", "current_discounts", "list_products", "category_sku_counts", "recent_price_changes",
    "changes_by_direction", "biggest_price_drops", "category_change_summary", "run_summary",
    "approx_distinct_keys_per_run", "approx_category_price_quantiles", "check_constraints",
    "read_search_responses", "split_malformed", "extract_products", "extract_products_full", "dedupe_products",
    "flatten_skus", "category_paths", "match_requested_products", "list_product_sitemaps",
    "sitemap_product_ids", "distinct_product_ids", "build_search_index", "search_products", "price_extremes",
    "price_drop_alerts", "category_price_index",
]
# Jobs whose single-partition windows run over limited or per-load rows.
LIMITED_WINDOWS = {"volatility_leaderboard", "browse_results", "search_page", "catalog_churn_by_run",
                   "delisted_products", "upsert_categories", "link_product_categories"}


def plan_text(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_JOBS)
def test_no_python_and_no_global_window(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, tables_dir()))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    if name not in LIMITED_WINDOWS:
        assert "SinglePartition" not in plan


def test_refresh_scans_prices_once(spark):
    df = jobs.compute_volatility(spark, tables_dir())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [IsNotNull(timestamp), IsNotNull(price), GreaterThanOrEqual(timestamp" in plan


def test_daily_backfill_scans_prices_once(spark):
    df = jobs.volatility_backfill_daily(spark, tables_dir())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_references_are_checked_after_rows_are_counted(spark):
    lines = jobs.check_constraints(spark, tables_dir())._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joined = [below for line, below in zip(lines, lines[1:]) if "Join Left" in line]
    assert len(joined) == 3 and all("Aggregate" in side for side in joined)


def test_leaderboard_window_runs_after_the_limit(spark):
    df = jobs.volatility_leaderboard(spark, tables_dir())
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("GlobalLimit")


def test_global_window_check_sees_limited_windows(spark):
    assert "SinglePartition" in plan_text(jobs.volatility_leaderboard(spark, tables_dir()))
