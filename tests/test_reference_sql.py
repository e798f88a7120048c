"""Each read job against its reference SQL, run in DuckDB over the same tables (sf0.01)."""

import pytest

from pricelab import jobs
from pricelab.sqltext import sql_text

from .conftest import assert_same_rows, rows_of_duck, rows_of_spark, tables_dir

CASES = [
    ("latest_prices", "latest_prices"),
    ("price_as_of", "price_as_of"),
    ("backfill_price_changes", "price_changes"),
    ("replay_runs_changes", "run_price_changes"),
    ("dedupe_prices_per_run", "prices_one_per_run"),
    ("availability_changes", "availability_events"),
    ("price_history", "sku_history"),
    ("history_window", "sku_history_last_week"),
    ("product_summary", "sku_page_header"),
    ("compute_volatility", "trailing_volatility"),
    ("upsert_volatility", "merged_volatility"),
    ("top_volatility", "most_volatile_products"),
    ("volatility_leaderboard", "volatility_ranking"),
    ("sku_volatility", "one_key_volatility"),
    ("volatility_cards", "volatility_window_cards"),
    ("current_catalog", "catalog_with_latest_price"),
    ("current_discounts", "discounted_products"),
    ("list_products", "first_products_by_key"),
    ("register_run", "runs_with_next"),
    ("category_sku_counts", "keys_per_category"),
    ("recent_price_changes", "newest_price_changes"),
    ("changes_by_direction", "labelled_recent_changes"),
    ("biggest_price_drops", "deepest_recent_cuts"),
    ("category_change_summary", "changes_per_top_category"),
    ("run_summary", "per_run_counts"),
    ("catalog_churn_by_run", "key_churn_per_run"),
    ("check_constraints", "table_rule_violations"),
    ("price_extremes", "trailing_price_extremes"),
    ("delisted_products", "missing_from_latest_run"),
    ("price_drop_alerts", "prices_below_recent_low"),
    ("category_price_index", "daily_category_median_price"),
    ("promotion_periods", "promotion_stretches"),
    ("inflation_index", "like_for_like_index"),
    ("discount_check", "discounts_against_history"),
    ("split_malformed", "product_reject_reasons"),
    ("read_search_responses", "pricelab.sources:landed_product_documents"),
    ("upgrade_legacy_tables", "pricelab.plans:legacy_rows_as_prices"),
    ("refresh_volatility", "trailing_volatility"),
    ("stream_latest_prices", "latest_prices"),
    ("stream_price_changes", "price_changes"),
    ("flatten_skus", "=FLATTEN_SKUS_SQL"),
    ("category_paths", "=CATEGORY_PATHS_SQL"),
    ("dedupe_products", "=DEDUPE_PRODUCTS_SQL"),
    ("match_requested_products", "=MATCH_REQUESTED_PRODUCTS_SQL"),
    ("load_catalog_run", "=NEW_RUN_PRICES_SQL"),
    ("stream_ingest", "=NEW_RUN_PRICES_SQL"),
    ("append_prices", "=PRICES_WITH_NEW_RUN_SQL"),
    ("detect_price_changes", "=RUN_PRICE_CHANGES_SQL"),
    ("append_price_changes", "=APPENDED_CHANGE_LOG_SQL"),
    ("upsert_categories", "=CATEGORIES_WITH_NEW_PATHS_SQL"),
    ("upsert_products", "=PRODUCTS_MERGED_WITH_RUN_SQL"),
    ("link_product_categories", "=LINKS_WITH_RUN_SQL"),
    ("scheduled_collection_run", "=SCHEDULED_RUN_VOLATILITY_SQL"),
    ("stream_run_summary", "pricelab.streaming:rows_and_keys_per_run"),
    ("search_products", "~SEARCH_PRODUCTS_SQL"),
    ("search_products_ranked", "~SEARCH_PRODUCTS_RANKED_SQL"),
    ("search_suggestions", "~SEARCH_SUGGESTIONS_SQL"),
    ("browse_results", "~BROWSE_RESULTS_SQL"),
    ("search_page", "~SEARCH_PAGE_SQL"),
]


def reference(sql_name):
    if sql_name.startswith("~"):
        from pricelab.operators import search_sql

        return getattr(search_sql, sql_name[1:])
    if sql_name.startswith("="):
        from pricelab.operators import extract_sql

        return getattr(extract_sql, sql_name[1:])
    package, _, name = sql_name.rpartition(":")
    return sql_text(package or "pricelab.operators", name)


@pytest.mark.slow
def test_daily_volatility_matches_reference_sql(spark, duck):
    got = rows_of_spark(jobs.volatility_backfill_daily(spark, tables_dir()))
    expected = rows_of_duck(duck, sql_text("pricelab.operators", "daily_volatility"))
    assert_same_rows(got, expected)


@pytest.mark.parametrize("q,sort,page", [
    ("Ximezu do Vale", "price_desc", 1), ("Ximezu do Vale", "price_asc", 2), ("vale", "relevance", 2),
    (" Leite  integral ", "price_asc", 1), ("de", "relevance", 1), ("x", "relevance", 1),
])
def test_search_pages_match_reference_sql(spark, duck, q, sort, page):
    from pricelab.operators import search_sql

    got = rows_of_spark(jobs.browse_results(spark, tables_dir(), q=q, sort=sort, page=page))
    assert_same_rows(got, rows_of_duck(duck, search_sql.browse_sql(q, sort, page)))
    ranked = rows_of_spark(jobs.search_products_ranked(spark, tables_dir(), q=q, limit=30))
    assert_same_rows(ranked, rows_of_duck(duck, search_sql.search_sql(q, 30, "rank")))
