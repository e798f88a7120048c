"""Worked cases for price changes, latest rows, volatility and the page rules, on rows built here."""

import datetime as dt
from decimal import Decimal as D

import pytest

from pricelab import schemas
from pricelab.operators import prices as px
from pricelab.operators import reports as rep
from pricelab.operators import volatility as vol

UTC = dt.timezone.utc


def ts(day, hour=3):
    return dt.datetime(2026, 11, day, hour, 0, tzinfo=UTC)


def naive(t):
    """Timestamps come back from a UTC session as naive UTC datetimes."""
    return t.replace(tzinfo=None)


def prices_df(spark, rows):
    """rows: (sku, ean, price, timestamp, run_id[, available, list_price])."""
    full = []
    for r in rows:
        sku, ean, price, t, run = r[:5]
        available = r[5] if len(r) > 5 else True
        list_price = r[6] if len(r) > 6 else price
        full.append((sku, ean, None if price is None else D(str(price)),
                     None if list_price is None else D(str(list_price)), available, t, run))
    return spark.createDataFrame(full, schemas.struct_type(schemas.PRICES))


def changes(spark, rows, **kw):
    out = px.backfill_price_changes(prices_df(spark, rows), **kw).orderBy("timestamp").collect()
    return [(float(r.old_price), float(r.new_price), r.change_percent) for r in out]


def test_up_then_down(spark):
    rows = [("1", "a", p, ts(i + 1), i + 1) for i, p in enumerate([10, 10, 12.5, 10])]
    assert changes(spark, rows) == [(10.0, 12.5, 25.0), (12.5, 10.0, -20.0)]


def test_null_in_between_is_no_change(spark):
    rows = [("1", "a", p, ts(i + 1), i + 1) for i, p in enumerate([10, None, 12])]
    assert changes(spark, rows) == []


def test_absent_from_a_run_compares_with_last_row(spark):
    rows = [("1", "a", 10, ts(1), 1), ("1", "a", 12.5, ts(3), 3)]
    assert changes(spark, rows) == [(10.0, 12.5, 25.0)]


def test_change_from_zero_has_null_percent(spark):
    rows = [("1", "a", p, ts(i + 1), i + 1) for i, p in enumerate([10, 0, 5])]
    assert changes(spark, rows) == [(10.0, 0.0, -100.0), (0.0, 5.0, None)]


def test_repeated_rows_repeat_changes_and_keys_stay_apart(spark):
    rows = [("1", "a", 10, ts(1), 1), ("1", "a", 11, ts(2), 2), ("1", "a", 11, ts(2), 2),
            ("1", "b", 11, ts(1), 1), ("2", "a", 10, ts(2), 2)]
    assert changes(spark, rows) == [(10.0, 11.0, pytest.approx(10.0)), (10.0, 11.0, pytest.approx(10.0))]


def test_windowed_changes_use_the_row_before_the_window(spark):
    rows = [("1", "a", 10, ts(1), 1), ("1", "a", 12, ts(20), 20), ("1", "a", 9, ts(25), 25)]
    got = changes(spark, rows, start=ts(15), end=ts(30))
    assert [(o, n) for o, n, _ in got] == [(10.0, 12.0), (12.0, 9.0)]


def test_replay_equals_backfill_on_run_rows(spark):
    rows = [("1", "a", 10, ts(1), None), ("1", "a", 11, ts(2), None), ("1", "a", 12, ts(3), 3),
            ("1", "a", 12, ts(4), 4), ("1", "a", 13, ts(5), 5)]
    df = prices_df(spark, rows)
    replay = sorted(map(tuple, px.replay_runs_changes(df).collect()), key=repr)
    full = sorted((tuple(r) for r in px.backfill_price_changes(df).collect() if r.run_id is not None), key=repr)
    assert replay == full and len(replay) == 2


def test_latest_row_prefers_run_over_null_run_at_same_time(spark):
    rows = [("1", "a", 10, ts(1), None), ("1", "a", 11, ts(1), 7), ("1", "a", None, ts(2), None)]
    latest = px.latest_prices(prices_df(spark, rows)).collect()
    assert len(latest) == 1 and latest[0].price is None and latest[0].timestamp == naive(ts(2))
    earlier = px.latest_prices(prices_df(spark, rows[:2])).collect()
    assert earlier[0].run_id == 7 and earlier[0].price == D("11")


def test_price_as_of_keeps_null_price(spark):
    rows = [("1", "a", 10, ts(1), 1), ("1", "a", None, ts(2), 2), ("1", "a", 12, ts(3), 3)]
    got = px.price_as_of(prices_df(spark, rows), ts(2, 12)).collect()
    assert got[0].price is None and got[0].timestamp == naive(ts(2))


def test_availability_events(spark):
    rows = [("1", "a", 10, ts(1), 1, True), ("1", "a", 10, ts(2), 2, None), ("1", "a", 10, ts(3), 3, False),
            ("1", "a", 10, ts(4), 4, True)]
    got = [(r.went, r.timestamp) for r in px.availability_changes(prices_df(spark, rows)).orderBy("timestamp").collect()]
    assert got == [("out", naive(ts(2))), ("back", naive(ts(4)))]


def test_product_summary_list_price_rules(spark):
    rows = [(str(i), "a", 10, ts(1), 1, True, lp) for i, lp in enumerate([10, 0, 12, 8, None])]
    rows.append(("9", "a", None, ts(1), 1, None, 5))
    got = {r.sku: (r.shown_list_price, r.available) for r in px.product_summary(prices_df(spark, rows)).collect()}
    assert got["0"][0] is None and got["1"][0] is None and got["4"][0] is None
    assert got["2"][0] == D("12") and got["3"][0] == D("8")
    assert got["9"] == (D("5"), False)


def metrics(spark, rows, as_of=ts(30, 0), **kw):
    return vol.compute_volatility(prices_df(spark, rows), as_of, **kw)


def test_volatility_of_one_to_ten(spark):
    rows = [("1", "a", p, ts(20 + p % 5, p), p) for p in range(1, 11)]
    got = metrics(spark, rows).filter("window_days = 30").collect()[0]
    assert (got.stddev_price, got.mean_price, got.cv, got.sample_size) == (
        D("3.027650"), D("5.500000"), D("0.550482"), 10)


def test_volatility_needs_ten_non_null_prices(spark):
    rows = [("1", "a", p, ts(20, p), p) for p in range(1, 10)] + [("1", "a", None, ts(21), 10)]
    assert metrics(spark, rows).count() == 0


def test_volatility_of_constant_and_zero_prices(spark):
    rows = [("1", "a", 5, ts(28, h), h) for h in range(10)] + [("2", "a", 0, ts(28, h), h) for h in range(10)]
    got = {r.sku: r.cv for r in metrics(spark, rows).filter("window_days = 7").collect()}
    assert got == {"1": D("0E-6"), "2": None}


def test_volatility_window_bounds_are_inclusive(spark):
    as_of = ts(30, 0)
    edge = as_of - dt.timedelta(days=7)
    rows = [("1", "a", 10 + h, ts(28, h), h) for h in range(9)] + [("1", "a", 1, edge, 99)]
    got = metrics(spark, rows, as_of).filter("window_days = 7").collect()
    assert len(got) == 1 and got[0].sample_size == 10
    just_out = [("1", "a", 10 + h, ts(28, h), h) for h in range(9)] + [("1", "a", 1, edge - dt.timedelta(microseconds=1), 99)]
    assert metrics(spark, just_out, as_of).filter("window_days = 7").count() == 0


def test_scaling_prices_keeps_cv(spark):
    base = [("1", "a", 3 + (h * 7) % 5, ts(25, h), h) for h in range(12)]
    scaled = [(s, e, p * 10, t, r) for s, e, p, t, r in base]
    def cv(rows):
        return metrics(spark, rows).filter("window_days = 7").collect()[0].cv

    assert cv(base) == cv(scaled)


def test_daily_backfill_equals_single_refresh(spark):
    rows = [("1", "a", 10 + (h * 13) % 7, ts(1 + h % 28, h % 24), h) for h in range(80)]
    rows += [("1", "a", 9, ts(15, 0), 500), ("2", "b", 4, ts(15, 0), 501)] * 6
    df = prices_df(spark, rows)
    daily = vol.volatility_backfill_daily(df, ts(10, 0), ts(30, 0))
    for day in (10, 15, 16, 23, 30):
        single = sorted(map(tuple, vol.compute_volatility(df, ts(day, 0)).collect()), key=repr)
        from_daily = sorted(map(tuple, daily.filter(daily.computed_at == ts(day, 0)).collect()), key=repr)
        assert single == from_daily


def test_upsert_keeps_rows_that_no_longer_qualify(spark):
    old = [("1", "a", p, ts(10, p), p) for p in range(1, 11)] + [("2", "a", p, ts(10, p), p) for p in range(1, 11)]
    new = [("2", "a", p * 2, ts(29, p), p) for p in range(1, 11)]
    stored = vol.compute_volatility(prices_df(spark, old), ts(11, 0), windows=(7,))
    fresh = vol.compute_volatility(prices_df(spark, new), ts(30, 0), windows=(7,))
    got = {r.sku: r.computed_at for r in vol.upsert_volatility(stored, fresh).collect()}
    assert got == {"1": naive(ts(11, 0)), "2": naive(ts(30, 0))}


def test_volatility_cards_mark_missing_windows(spark):
    rows = [("1", "a", 1 + p % 3, ts(5, p), p) for p in range(12)]
    cards = vol.volatility_cards(metrics(spark, rows)).orderBy("window_days").collect()
    assert [(c.window_days, c.has_data) for c in cards] == [(7, False), (30, True), (90, True)]


def test_leaderboard_positions_percent_and_share(spark):
    top = spark.createDataFrame(
        [("1", "a", "A", D("0.2")), ("2", "a", "B", D("0.1"))],
        "sku string, ean string, name string, cv decimal(24,6)",
    )
    got = [(r.position, r.cv_pct, r.share) for r in vol.volatility_leaderboard(top).orderBy("position").collect()]
    assert got == [(1, D("20.00"), D("100.0")), (2, D("10.00"), D("50.0"))]


def test_changes_by_direction_labels(spark):
    recent = spark.createDataFrame(
        [("1", "a", None, D("10"), D("12.5"), 25.0, ts(1)), ("2", "a", "", D("0"), D("5"), None, ts(1)),
         ("3", "a", "X", D("3"), D("2"), -33.335, ts(1))],
        "sku string, ean string, name string, old_price decimal(18,4), new_price decimal(18,4), "
        "change_percent double, timestamp timestamp",
    )
    rows = {r.sku: r for r in rep.changes_by_direction(recent, "all").collect()}
    assert (rows["1"].name, rows["1"].dir, rows["1"].pct_label) == ("—", "up", "+25.00%")
    assert (rows["2"].dir, rows["2"].pct_label) == ("up", None)
    assert rows["3"].pct_label == "-33.34%"
    assert {r.sku for r in rep.changes_by_direction(recent, "up").collect()} == {"1", "2"}
    assert {r.sku for r in rep.changes_by_direction(recent, "down").collect()} == {"3"}
