"""Trailing price volatility per key and window.

For a key and window ``w`` at instant ``as_of``, the sample is every row with
a non-null price and ``as_of - w days <= timestamp <= as_of`` (zero,
repeated and unavailable prices all count).  A group needs at least
``min_sample`` rows.  Measures:

* ``stddev_price``: sample standard deviation,
* ``mean_price``: mean,
* ``cv = stddev / mean`` from the unrounded values, null when the mean is 0,

each rounded half-up to 6 places.

Both the single refresh and the daily backfill reduce rows to three exact
sums per group (count, sum of prices, sum of squared prices in units of
1/10000), so the variance is computed from an exact integer numerator and the
two jobs agree to the last digit.  Sums are associative, so Spark adds them
map-side before the shuffle and a hot key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import round_half_up
from ..functions.timefmt import days_before, epoch_day, epoch_day_ceil, is_midnight, ts_lit
from ..schemas import KEY
from .catalog import product_fields

WINDOWS = (7, 30, 90)
MIN_SAMPLE = 10
METRIC_COLUMNS = [
    "sku", "ean", "window_days", "stddev_price", "mean_price", "cv", "sample_size", "computed_at",
]


def _units(price: Column) -> Column:
    """The price as an exact integer count of 1/10000 BRL."""
    return (price.cast("decimal(18,4)") * F.lit(10000)).cast("decimal(22,0)")


def _squared_units(price: Column) -> Column:
    u = _units(price)
    return (u * u).cast("decimal(38,0)")


def measures(n: Column, total: Column, total_sq_units: Column) -> list[Column]:
    """``stddev_price, mean_price, cv`` from count, sum and sum of squared units."""
    n_dec = n.cast("decimal(20,0)")
    total_units = (total.cast("decimal(28,4)") * F.lit(10000)).cast("decimal(38,0)")
    numerator = (n_dec * total_sq_units.cast("decimal(38,0)")).cast("decimal(38,0)") - (
        total_units * total_units
    ).cast("decimal(38,0)")
    variance = F.when(
        n > 1, numerator.cast("double") / (n.cast("double") * (n - 1).cast("double")) / F.lit(1e8)
    )
    stddev = F.sqrt(F.greatest(variance, F.lit(0.0)))
    mean = total.cast("decimal(28,4)") / n_dec
    cv = F.when(mean != 0, stddev / mean.cast("double"))
    return [
        round_half_up(stddev, 6).alias("stddev_price"),
        round_half_up(mean, 6).alias("mean_price"),
        round_half_up(cv, 6).alias("cv"),
    ]


def compute_volatility(
    prices: DataFrame, as_of, windows=WINDOWS, min_sample: int = MIN_SAMPLE
) -> DataFrame:
    """Volatility of every key for each trailing window, in one scan.

    The widest window's bounds are literals, so Parquet row groups outside it
    are skipped.  Rows are summed once per key and band (the narrowest window
    holding them) with a map-side partial aggregation; a second, small
    aggregation adds the bands up per window, and the groups are unpivoted
    afterwards.
    """
    windows = sorted(set(int(w) for w in windows))
    upper = ts_lit(as_of)
    rows = prices.filter(
        F.col("price").isNotNull()
        & (F.col("timestamp") >= ts_lit(days_before(as_of, max(windows))))
        & (F.col("timestamp") <= upper)
    ).select(*KEY, "price", "timestamp")
    # Each row counts once, in the narrowest window that holds it; a window's
    # sums are then the sums of its own and all narrower bands (at most
    # ``len(windows)`` rows per key after the first aggregation).
    band = F.lit(len(windows) - 1)
    for i in reversed(range(len(windows) - 1)):
        band = F.when(F.col("timestamp") >= ts_lit(days_before(as_of, windows[i])), F.lit(i)).otherwise(band)
    banded = rows.groupBy(*KEY, band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("s"),
        F.sum(_squared_units(F.col("price"))).alias("q"),
    )
    aggs = []
    for i, w in enumerate(windows):
        inside = F.col("band") <= i
        aggs += [
            F.sum(F.when(inside, F.col("n"))).alias(f"n{w}"),
            F.sum(F.when(inside, F.col("s"))).alias(f"s{w}"),
            F.sum(F.when(inside, F.col("q"))).alias(f"q{w}"),
        ]
    sums = banded.groupBy(*KEY).agg(*aggs)
    per_window = F.explode(
        F.array(*[
            F.struct(
                F.lit(w).alias("w"),
                F.col(f"n{w}").alias("n"),
                F.col(f"s{w}").cast("decimal(38,4)").alias("s"),
                F.col(f"q{w}").cast("decimal(38,0)").alias("q"),
            )
            for w in windows
        ])
    ).alias("g")
    long = sums.select(*KEY, per_window).select(*KEY, "g.*").filter(F.col("n") >= min_sample)
    return long.select(
        *KEY,
        F.col("w").cast("int").alias("window_days"),
        *measures(F.col("n"), F.col("s"), F.col("q")),
        F.col("n").cast("bigint").alias("sample_size"),
        upper.alias("computed_at"),
    )


def volatility_backfill_daily(
    prices: DataFrame, first_day, last_day, windows=WINDOWS, min_sample: int = MIN_SAMPLE
) -> DataFrame:
    """``compute_volatility`` at every UTC midnight from ``first_day`` to ``last_day``.

    Rows are reduced once to daily sums per key: bucket ``k`` holds the rows
    with ``timestamp`` in ``(day k-1, day k]``, and separately the rows exactly
    at midnight ``k``.  The window ``[d - w, d]`` is then buckets
    ``d-w+1 .. d`` plus the midnight rows of ``d - w``, which range frames over
    the day index add up.  Each key gets a dense run of days so that days
    without rows still report their trailing window.  The per-key windows see
    one row per day, whatever the number of observations.
    """
    windows = sorted(set(int(w) for w in windows))
    wmax = max(windows)
    d0, d1 = epoch_day(first_day), epoch_day(last_day)
    rows = prices.filter(
        F.col("price").isNotNull()
        & (F.col("timestamp") >= ts_lit(days_before(first_day, wmax)))
        & (F.col("timestamp") <= ts_lit(last_day))
    ).select(*KEY, "price", "timestamp")
    midnight = is_midnight(F.col("timestamp"))
    daily = rows.groupBy(*KEY, epoch_day_ceil(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("bn"),
        F.sum("price").alias("bs"),
        F.sum(_squared_units(F.col("price"))).alias("bq"),
        F.count(F.when(midnight, F.lit(1))).alias("mn"),
        F.sum(F.when(midnight, F.col("price"))).alias("ms"),
        F.sum(F.when(midnight, _squared_units(F.col("price")))).alias("mq"),
    )
    # Each key needs a row for every day whose window holds any of its data.
    # A daily row at day k stands for itself and for the days up to the key's
    # next data day (at most ``wmax`` ahead), which carry zero sums; the
    # rolling window then runs over these dense rows.  The next data day
    # comes from a window with the same partitioning and order as the
    # rolling one, so the plan has one scan and one shuffle into it.
    by_day = Window.partitionBy(*KEY).orderBy("day")
    with_next = daily.withColumn("next_day", F.lead("day").over(by_day))
    last = F.least(F.coalesce(F.col("next_day") - 1, F.col("day") + wmax), F.col("day") + wmax)
    sums = ("bn", "bs", "bq", "mn", "ms", "mq")
    dense = with_next.select(*KEY, "day", *sums, F.explode(F.sequence(F.col("day"), last)).alias("d"))
    both = dense.select(
        *KEY,
        F.col("d").alias("day"),
        *[F.when(F.col("d") == F.col("day"), F.col(m)).alias(m) for m in sums],
        F.col("d").between(d0, d1).alias("is_day"),
    )
    # Running totals make every window an O(1) difference per row: the sum
    # over days ``d-w+1 .. d`` is the total through ``d`` minus the total
    # through the last day at or before ``d - w`` (frames from the start are
    # evaluated incrementally, unlike bounded frames).  Decimal totals keep
    # the differences exact.
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.select(
        *KEY, "day", "is_day", "mn", "ms", "mq",
        F.sum(F.coalesce("bn", F.lit(0))).over(running).alias("cn"),
        F.sum(F.coalesce("bs", F.lit(0)).cast("decimal(28,4)")).over(running).cast("decimal(38,4)").alias("cs"),
        F.sum(F.coalesce("bq", F.lit(0)).cast("decimal(38,0)")).over(running).cast("decimal(38,0)").alias("cq"),
    )
    cols = []
    for w in windows:
        before = by_day.rangeBetween(Window.unboundedPreceding, -w)
        edge = by_day.rangeBetween(-w, -w)

        def window_sum(total, edge_col, kind):
            prior = F.coalesce(F.last(total).over(before), F.lit(0)).cast(kind)
            at_edge = F.coalesce(F.sum(edge_col).over(edge), F.lit(0)).cast(kind)
            return (F.col(total).cast(kind) - prior + at_edge).cast(kind)

        cols.append(
            F.struct(
                F.lit(w).alias("w"),
                window_sum("cn", "mn", "bigint").alias("n"),
                window_sum("cs", "ms", "decimal(38,4)").alias("s"),
                window_sum("cq", "mq", "decimal(38,0)").alias("q"),
            )
        )
    rolled = both.select(*KEY, "day", "is_day", F.array(*cols).alias("ws")).filter("is_day")
    long = rolled.select(*KEY, "day", F.explode("ws").alias("g")).select(*KEY, "day", "g.*").filter(
        F.col("n") >= min_sample
    )
    computed_at = F.timestamp_seconds(F.col("day").cast("bigint") * 86400)
    return long.select(
        *KEY,
        F.col("w").cast("int").alias("window_days"),
        *measures(F.col("n"), F.col("s"), F.col("q")),
        F.col("n").cast("bigint").alias("sample_size"),
        computed_at.alias("computed_at"),
    )


def upsert_volatility(metrics: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh rows replace stored ones per ``(K, window_days)``; rows no longer fresh stay."""
    return merged_volatility(metrics, fresh).select(*METRIC_COLUMNS)


def merged_volatility(metrics: DataFrame, fresh: DataFrame) -> DataFrame:
    """The merged metrics with marks of where each row was found: ``is_stored``, ``is_fresh``."""
    key = [*KEY, "window_days"]
    rest = [c for c in METRIC_COLUMNS if c not in key]
    old, new = (df.select(*key, F.struct(*rest).alias(name)) for df, name in ((metrics, "old"), (fresh, "new")))
    chosen = F.coalesce("new", "old").alias("m")
    both = old.join(new, on=key, how="full").select(*key, chosen, F.col("old").isNotNull().alias("is_stored"), F.col("new").isNotNull().alias("is_fresh"))
    return both.select(*key, "m.*", "is_stored", "is_fresh")


def volatility_refresh_report(metrics: DataFrame, fresh: DataFrame, windows=WINDOWS) -> DataFrame:
    """Per window, the rows a refresh wrote, added, left stale and holds in all, and those without a ``cv``."""
    count = lambda condition: F.coalesce(F.count_if(condition), F.lit(0))
    counts = merged_volatility(metrics, fresh).groupBy("window_days").agg(
        count(F.col("is_fresh")).alias("written"),
        count(~F.col("is_stored")).alias("added"),
        count(~F.col("is_fresh")).alias("kept"),
        F.count("*").alias("total"),
        count(F.col("cv").isNull()).alias("no_cv"),
    )
    asked = metrics.sparkSession.createDataFrame([(int(w),) for w in windows], "window_days int")
    return asked.join(counts, "window_days", "left").fillna(0)


def sku_volatility(metrics: DataFrame, sku: str, ean: str) -> DataFrame:
    """The metric rows of one key, by window."""
    return (
        metrics.filter((F.col("sku") == F.lit(sku)) & (F.col("ean") == F.lit(ean)))
        .select("window_days", "stddev_price", "mean_price", "cv", "sample_size")
        .orderBy("window_days")
    )


def volatility_cards(metrics: DataFrame, windows=WINDOWS) -> DataFrame:
    """One card per window for every key that has any metric; missing windows have no data."""
    keys = metrics.select(*KEY).distinct()
    cards = keys.select(*KEY, F.explode(F.array(*[F.lit(int(w)) for w in windows])).alias("window_days"))
    joined = cards.join(metrics, on=[*KEY, "window_days"], how="left")
    return joined.select(
        *KEY,
        "window_days",
        F.col("sample_size").isNotNull().alias("has_data"),
        round_half_up(F.col("cv") * 100, 2).alias("cv_pct"),
        "mean_price",
        "stddev_price",
        "sample_size",
    )


def top_volatility(metrics: DataFrame, products: DataFrame, window_days: int = 30, limit: int = 50) -> DataFrame:
    """The ``limit`` keys of one window with the highest ``cv`` (null last, ties by key), with product fields.

    Only keys present in ``products`` qualify.  The top-k runs before the
    product fields are joined, so the join sees ``limit`` rows.
    """
    product_keys = products.select(*KEY).distinct()
    eligible = metrics.filter(F.col("window_days") == F.lit(window_days)).join(product_keys, on=KEY, how="left_semi")
    top = eligible.orderBy(F.col("cv").desc_nulls_last(), "sku", "ean").limit(limit)
    fields = product_fields(products)
    return (
        top.join(fields, on=KEY, how="inner")
        .select(*KEY, "name", "brand", "url", "image", "stddev_price", "mean_price", "cv", "sample_size")
        .orderBy(F.col("cv").desc_nulls_last(), "sku", "ean")
    )


def volatility_leaderboard(top: DataFrame) -> DataFrame:
    """Number the top rows from 1, show ``cv`` as a percent and scale it to the leader.

    ``top`` is already limited, so the whole-frame window runs over at most
    ``limit`` rows.
    """
    whole = Window.partitionBy(F.lit(0))
    ordered = whole.orderBy(F.col("cv").desc_nulls_last(), "sku", "ean")
    leader = F.max("cv").over(whole)
    share = F.when((leader > 0) & F.col("cv").isNotNull(), F.col("cv") / leader * 100).otherwise(F.lit(0))
    return top.select(
        F.row_number().over(ordered).cast("int").alias("position"),
        "sku",
        "ean",
        "name",
        "cv",
        round_half_up(F.col("cv") * 100, 2).alias("cv_pct"),
        round_half_up(share, 1).alias("share"),
    )
