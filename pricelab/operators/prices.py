"""Price series: latest and as-of prices, change detection, history views.

Every operator here is keyed by ``K = (sku, ean)``.  One key may hold a large
share of all rows (a product observed many times per run), so operators first
collapse rows with a map-side partial aggregation and only then shuffle:
a per-key window never sees more than one row per distinct
``(timestamp, run_id, price)`` of that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import percent_change
from ..functions.timefmt import day_label, days_before, ts_lit
from ..schemas import KEY

PRICE_COLUMNS = ["sku", "ean", "price", "list_price", "available", "timestamp", "run_id"]
CHANGE_COLUMNS = ["sku", "ean", "old_price", "new_price", "change_percent", "timestamp", "run_id"]


REPEAT_CHUNK = 4096


def repeat_rows(df: DataFrame, count: str = "n", chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Each row of ``df`` repeated ``count`` times (the column is dropped).

    Counts come from collapsing identical rows and can be very large for a
    hot key.  Rows are first cut into chunks of at most ``chunk`` copies,
    the chunks are spread over tasks by a hash of their identity, and only
    then expanded, so no task builds a large array or emits a hot key's
    copies alone.
    """
    last_chunk = F.floor((F.col(count) - 1) / F.lit(chunk)).cast("int")
    chunks = df.filter(F.col(count) > 0).withColumn("_chunk", F.explode(F.sequence(F.lit(0), last_chunk)))
    sized = chunks.withColumn(
        "_size", F.least(F.lit(chunk).cast("long"), F.col(count) - F.col("_chunk").cast("long") * chunk).cast("int")
    )
    spread = sized.repartition(*[F.col(c) for c in df.columns if c != count], F.col("_chunk"))
    return spread.select(
        *[F.col(c) for c in df.columns if c != count],
        F.explode(F.array_repeat(F.lit(0), F.col("_size"))).alias("_copy"),
    ).drop("_copy")


def recency(ts: Column | None = None, run_id: Column | None = None) -> Column:
    """Ordering of observations: by timestamp, then run id with null lowest."""
    ts = F.col("timestamp") if ts is None else ts
    run_id = F.col("run_id") if run_id is None else run_id
    return F.struct(ts.alias("t"), run_id.isNotNull().alias("has_run"), F.coalesce(run_id, F.lit(0)).alias("r"))


def latest_rows(prices: DataFrame, value_columns: list[str] | None = None) -> DataFrame:
    """The newest row per key by ``(timestamp, run_id)``, null run id lowest.

    Implemented as ``max(struct(order, values))`` grouped by key: a hash or
    sort aggregate with a partial step before the shuffle, so a hot key is
    reduced on every map task instead of being sent whole to one reducer.
    Equal orders are broken by the values themselves, which keeps the result
    deterministic.
    """
    values = value_columns or [c for c in PRICE_COLUMNS if c not in KEY]
    packed = F.struct(recency().alias("o"), *[F.col(c) for c in values])
    return (
        prices.groupBy(*KEY)
        .agg(F.max(packed).alias("m"))
        .select(*KEY, *[F.col(f"m.{c}").alias(c) for c in values])
    )


def latest_and_compared(prices: DataFrame) -> DataFrame:
    """Per key, its newest row and ``compared``: the price that a later one is compared with.

    That is the largest price at the key's greatest timestamp, whatever the run.
    """
    values = [c for c in PRICE_COLUMNS if c not in KEY]
    newest = F.max(F.struct(recency().alias("o"), *values)).alias("m")
    compared = F.max(F.struct("timestamp", "price")).alias("t")
    found = prices.groupBy(*KEY).agg(newest, compared)
    return found.select(*KEY, *[f"m.{c}" for c in values], F.col("t.price").alias("compared"))


def latest_prices(prices: DataFrame, before_run: int | None = None) -> DataFrame:
    """The newest price row per key, even when its price is null.

    With ``before_run``, only rows with ``run_id < before_run`` count.
    """
    if before_run is not None:
        prices = prices.filter(F.col("run_id") < F.lit(before_run))
    return latest_rows(prices).select(*PRICE_COLUMNS)


def price_as_of(prices: DataFrame, at) -> DataFrame:
    """Each key's latest row at or before instant ``at`` (the price may be null)."""
    rows = prices.filter(F.col("timestamp") <= ts_lit(at))
    return latest_rows(rows, ["price", "available", "timestamp", "run_id"]).select(
        "sku", "ean", "price", "available", "timestamp"
    )


def change_groups_from(grouped: DataFrame) -> DataFrame:
    """Emit changes from rows grouped by ``(K, timestamp, run_id, price)``.

    ``grouped`` has a count ``n`` per group (``n = 0`` marks a context row
    that is compared against but never emitted).  The previous price of a row
    is the representative (largest non-null) price at the key's greatest
    earlier timestamp; a null representative means no change.
    """
    by_time = Window.partitionBy(*KEY).orderBy("_t")
    at_ts = by_time.rangeBetween(0, 0)
    earlier = by_time.rangeBetween(Window.unboundedPreceding, -1)
    with_prev = (
        grouped.repartition(*KEY)
        .withColumn("_t", F.unix_micros("timestamp"))
        .withColumn("rep", F.max("price").over(at_ts))
        .withColumn("old_price", F.last("rep").over(earlier))
    )
    changed = with_prev.filter(
        (F.col("n") > 0)
        & F.col("price").isNotNull()
        & F.col("old_price").isNotNull()
        & (F.col("price") != F.col("old_price"))
    )
    return changed.select(
        "sku",
        "ean",
        F.col("old_price").cast("decimal(18,4)").alias("old_price"),
        F.col("price").alias("new_price"),
        percent_change(F.col("old_price"), F.col("price")).alias("change_percent"),
        "timestamp",
        "run_id",
        "n",
    )


def changes_from_grouped(grouped: DataFrame) -> DataFrame:
    """The changes of ``change_groups_from``, one row per changed observation."""
    return repeat_rows(change_groups_from(grouped))


def price_change_groups(prices: DataFrame, start=None, end=None) -> DataFrame:
    """The price changes of a history with identical changes collapsed: one row and a count ``n``.

    A row with a non-null price at time ``t`` is a change when the key's rows
    at its greatest timestamp before ``t`` have a non-null price different
    from it.  With ``start``/``end``, only changes with
    ``start <= timestamp <= end`` are produced; the rows before ``start`` are
    reduced to one context row per key, so the time bounds reach the Parquet
    scan.  Reports that count or rank changes use this form directly.
    """
    rows = prices.select(*KEY, "price", "timestamp", "run_id")
    if end is not None:
        rows = rows.filter(F.col("timestamp") <= ts_lit(end))
    if start is None:
        grouped = rows.groupBy(*KEY, "timestamp", "run_id", "price").agg(F.count(F.lit(1)).alias("n"))
        return change_groups_from(grouped)
    in_range = rows.filter(F.col("timestamp") >= ts_lit(start))
    grouped = in_range.groupBy(*KEY, "timestamp", "run_id", "price").agg(F.count(F.lit(1)).alias("n"))
    context = (
        rows.filter(F.col("timestamp") < ts_lit(start))
        .groupBy(*KEY)
        .agg(F.max(F.struct("timestamp", "price")).alias("m"))
        .select(
            *KEY,
            F.col("m.timestamp").alias("timestamp"),
            F.lit(None).cast("bigint").alias("run_id"),
            F.col("m.price").alias("price"),
            F.lit(0).cast("bigint").alias("n"),
        )
    )
    return change_groups_from(grouped.unionByName(context))


def backfill_price_changes(prices: DataFrame, start=None, end=None) -> DataFrame:
    """All price changes of a history in one pass, one row per changed observation.

    Repeated rows emit repeated changes.  See ``price_change_groups`` for the
    rule and the time bounds.
    """
    return repeat_rows(price_change_groups(prices, start, end))


def top_changes(groups: DataFrame, order: list, limit: int) -> DataFrame:
    """The first ``limit`` changes in ``order`` from collapsed change groups.

    Groups are ranked first (a top-k over groups), then only the winners are
    expanded into rows and cut again to ``limit``.  No group can fill more than
    ``limit`` rows, so further copies are not made.
    """
    top_groups = groups.orderBy(*order).limit(limit).withColumn("n", F.least("n", F.lit(limit).cast("long")))
    return repeat_rows(top_groups).orderBy(*order).limit(limit)


def detect_price_changes(new_rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Changes of a run's rows against each key's latest earlier row.

    ``latest`` holds one row per key (its price may be null: then there is no
    change, so 10, null, 12 is not a change).  Availability and list price are
    ignored.  Both inputs are keyed by ``K``, so this is one shuffle join.
    """
    prev = latest.select(*KEY, F.col("price").alias("old_price"))
    joined = new_rows.join(prev, on=KEY, how="inner")
    changed = joined.filter(
        F.col("price").isNotNull() & F.col("old_price").isNotNull() & (F.col("price") != F.col("old_price"))
    )
    return changed.select(
        "sku",
        "ean",
        "old_price",
        F.col("price").alias("new_price"),
        percent_change(F.col("old_price"), F.col("price")).alias("change_percent"),
        "timestamp",
        "run_id",
    )


def replay_runs_changes(prices: DataFrame) -> DataFrame:
    """The change log as loading the runs one after another would build it.

    Loading run ``r`` compares its rows with each key's rows at the greatest
    earlier timestamp, which is exactly the single-pass rule, so the union of
    all loads is the single pass restricted to rows that belong to a run.
    """
    return backfill_price_changes(prices).filter(F.col("run_id").isNotNull())


def dedupe_prices_per_run(prices: DataFrame) -> DataFrame:
    """One observation per ``(sku, ean, run_id, timestamp)``; null run id is its own group."""
    group = [*KEY, "run_id", "timestamp"]
    return (
        prices.groupBy(*group)
        .agg(F.max(F.struct("price", "list_price", "available")).alias("m"))
        .select(*KEY, "m.price", "m.list_price", "m.available", "timestamp", "run_id")
    )


def availability_changes(prices: DataFrame) -> DataFrame:
    """When each key went out of stock or came back.

    Null availability reads as false.  A row whose value differs from the
    key's value at its previous timestamp is an event (``went`` is ``out`` or
    ``back``); the first timestamp of a key has nothing to differ from.
    Repeated rows repeat the event.  Rows are collapsed per
    ``(K, timestamp, run_id, value)`` before the per-key window.
    """
    avail = F.coalesce(F.col("available"), F.lit(False))
    grouped = prices.groupBy(*KEY, "timestamp", "run_id", avail.alias("avail")).agg(
        F.count(F.lit(1)).alias("n")
    )
    by_time = Window.partitionBy(*KEY).orderBy("_t")
    at_ts = by_time.rangeBetween(0, 0)
    earlier = by_time.rangeBetween(Window.unboundedPreceding, -1)
    with_prev = (
        grouped.repartition(*KEY)
        .withColumn("_t", F.unix_micros("timestamp"))
        .withColumn("rep", F.max("avail").over(at_ts))
        .withColumn("prev", F.last("rep").over(earlier))
    )
    events = with_prev.filter(F.col("prev").isNotNull() & (F.col("avail") != F.col("prev")))
    out = events.select(
        "sku",
        "ean",
        F.when(F.col("avail"), "back").otherwise("out").alias("went"),
        "timestamp",
        "run_id",
        "n",
    )
    return repeat_rows(out)


def price_history(prices: DataFrame, sku: str, ean: str | None = None) -> DataFrame:
    """All observations of one SKU (every EAN unless ``ean`` is given), oldest first."""
    rows = prices.filter(F.col("sku") == F.lit(sku))
    if ean is not None:
        rows = rows.filter(F.col("ean") == F.lit(ean))
    return rows.select("ean", "price", "list_price", "available", "timestamp").orderBy("timestamp", "ean")


def history_window(history: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Cut a history to ``timestamp >= as_of - days`` (0 keeps all) and add a ``dd/MM`` label."""
    if days not in (7, 30, 90, 0):
        raise ValueError("days must be one of 7, 30, 90 or 0")
    rows = history
    if days:
        rows = rows.filter(F.col("timestamp") >= ts_lit(days_before(as_of, days)))
    return rows.select(
        "price", "list_price", "available", "timestamp", day_label(F.col("timestamp")).alias("label")
    ).orderBy("timestamp")


def product_summary(prices: DataFrame) -> DataFrame:
    """The header of each SKU's page, from its last observation over all EANs.

    The list price is shown only when it is not null, not zero and differs
    from the price (a null price differs from any list price).  Null
    availability means unavailable.
    """
    packed = F.struct(recency().alias("o"), "ean", "price", "list_price", "available", "timestamp")
    last = prices.groupBy("sku").agg(F.max(packed).alias("m")).select("sku", "m.*").drop("o")
    shown = F.when(
        F.col("list_price").isNotNull()
        & (F.col("list_price") != 0)
        & ~F.col("list_price").eqNullSafe(F.col("price")),
        F.col("list_price"),
    )
    return last.select(
        "sku",
        "ean",
        "price",
        shown.cast("decimal(18,4)").alias("shown_list_price"),
        F.coalesce(F.col("available"), F.lit(False)).alias("available"),
        "timestamp",
    )
