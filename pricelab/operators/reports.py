"""Reports over the change log, runs and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import brl_label
from ..functions.timefmt import day_time_label, days_before, ts_lit
from ..schemas import KEY
from .catalog import key_level1, product_fields
from .prices import price_change_groups, top_changes


def recent_price_changes(changes: DataFrame, products: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` newest changes of keys in ``products`` (ties by key), with product fields.

    ``changes`` may be the collapsed change groups (with a copy count ``n``):
    the top-k then runs over groups and expands only the winners.  Product
    fields are joined to the ``limit`` survivors only.
    """
    keys = products.select(*KEY).distinct()
    order = [F.col("timestamp").desc(), F.col("sku"), F.col("ean")]
    eligible = changes.join(keys, on=KEY, how="left_semi")
    if "n" in changes.columns:
        top = top_changes(eligible, order, limit)
    else:
        top = eligible.orderBy(*order).limit(limit)
    fields = product_fields(products)
    return (
        top.join(fields, on=KEY)
        .select(*KEY, "name", "brand", "image", "url", "old_price", "new_price", "change_percent", "timestamp")
        .orderBy(*order)
    )


def changes_by_direction(recent: DataFrame, direction: str = "all", carry: tuple[str, ...] = ()) -> DataFrame:
    """Filter the latest changes by direction and add the page's labels.

    A null percent (change from zero) counts by the sign of ``new - old``.
    Columns named in ``carry`` are kept.
    """
    if direction not in ("up", "down", "all"):
        raise ValueError("direction must be up, down or all")
    sign = F.signum((F.col("new_price") - F.col("old_price")).cast("double"))
    rows = recent
    if direction == "up":
        rows = rows.filter(sign > 0)
    elif direction == "down":
        rows = rows.filter(sign < 0)
    pct = F.round(F.col("change_percent").cast("decimal(38,18)"), 2)
    pct_label = F.when(F.col("change_percent").isNull(), F.lit(None)).otherwise(
        F.concat(F.when(F.col("change_percent") > 0, F.lit("+")).otherwise(F.lit("")),
                 pct.cast("decimal(38,2)").cast("string"), F.lit("%"))
    )
    name = F.coalesce(F.when(F.col("name") != "", F.col("name")), F.lit("—"))
    return rows.select(
        *KEY,
        name.alias("name"),
        "old_price",
        "new_price",
        "change_percent",
        F.when(sign > 0, "up").when(sign < 0, "down").alias("dir"),
        pct_label.alias("pct_label"),
        "timestamp",
        *carry,
    )


def changes_page(recent: DataFrame, direction: str = "all") -> DataFrame:
    """One card per change as the page shows it: place, brand and time, both prices, signed percent.

    ``recent`` is already limited, so the whole-frame window numbers a page of rows.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("timestamp").desc(), *KEY)
    return changes_by_direction(recent, direction, carry=("brand",)).select(
        F.row_number().over(order).cast("int").alias("position"),
        *KEY,
        "name",
        F.concat(F.coalesce("brand", F.lit("")), F.lit(" · "), day_time_label(F.col("timestamp"))).alias("meta"),
        brl_label(F.col("new_price")).alias("new_label"),
        brl_label(F.col("old_price")).alias("old_label"),
        "pct_label",
    )


def biggest_price_drops(prices: DataFrame, products: DataFrame, as_of, days: int = 7, limit: int = 50) -> DataFrame:
    """The ``limit`` deepest cuts with ``as_of - days <= timestamp <= as_of`` (ties: newest, then key)."""
    groups = price_change_groups(prices, start=days_before(as_of, days), end=as_of)
    cuts = groups.filter(F.col("change_percent").isNotNull() & (F.col("change_percent") < 0))
    keys = products.select(*KEY).distinct()
    order = [F.col("change_percent"), F.col("timestamp").desc(), F.col("sku"), F.col("ean")]
    top = top_changes(cuts.join(keys, on=KEY, how="left_semi"), order, limit)
    names = product_fields(products, ("name",))
    return (
        top.join(names, on=KEY)
        .select(*KEY, "name", "old_price", "new_price", "change_percent", "timestamp")
        .orderBy(*order)
    )


def category_change_summary(
    prices: DataFrame, bridge: DataFrame, categories: DataFrame, as_of, days: int = 30
) -> DataFrame:
    """Rises, cuts, changed keys and mean percent per top-level category over a period.

    A change counts once per distinct ``level1`` its key links to.  Identical
    changes stay collapsed with their count ``n``, which weights the sums.
    """
    groups = price_change_groups(prices, start=days_before(as_of, days), end=as_of)
    joined = groups.join(key_level1(bridge, categories), on=KEY)
    with_pct = F.col("change_percent").isNotNull()
    return joined.groupBy("level1").agg(
        F.sum(F.when(F.col("new_price") > F.col("old_price"), F.col("n")).otherwise(0)).cast("bigint").alias("ups"),
        F.sum(F.when(F.col("new_price") < F.col("old_price"), F.col("n")).otherwise(0)).cast("bigint").alias("downs"),
        F.count_distinct("sku", "ean").alias("keys"),
        (F.sum(F.when(with_pct, F.col("change_percent") * F.col("n")))
         / F.sum(F.when(with_pct, F.col("n")))).alias("mean_pct"),
    )


def run_summary(runs: DataFrame, prices: DataFrame, changes: DataFrame) -> DataFrame:
    """Per run: distinct keys, price rows, null prices and changes (zeros for empty runs).

    ``changes`` may be collapsed change groups; their counts ``n`` are summed.
    """
    per_run = prices.filter(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.count_distinct("sku", "ean").alias("skus"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("null_prices"),
    )
    copies = F.col("n") if "n" in changes.columns else F.lit(1)
    per_change = changes.filter(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.sum(copies).alias("changes")
    )
    base = runs.select(F.col("id").alias("run_id"), "timestamp")
    out = base.join(per_run, on="run_id", how="left").join(per_change, on="run_id", how="left")
    return out.select(
        "run_id",
        "timestamp",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("skus", "price_rows", "null_prices", "changes")],
    )


def catalog_churn_by_run(prices: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run with rows: keys present, keys seen for the first time, keys gone since the previous run.

    Rows reduce to distinct ``(K, run)`` first; the runs that have rows (one
    row per load, a few a day) are numbered in time order by a single small
    window; a per-key window over that key's run
    numbers then finds first appearances and gaps.
    """
    present = prices.filter(F.col("run_id").isNotNull()).select(*KEY, "run_id").distinct()
    with_rows = prices.filter(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.min("timestamp").alias("seen_at")
    )
    stamps = runs.select(F.col("id").alias("run_id"), F.col("timestamp").alias("run_at"))
    order = (
        with_rows.join(stamps, on="run_id", how="left")
        .withColumn("at", F.coalesce("run_at", "seen_at"))
        .withColumn("idx", F.row_number().over(Window.orderBy("at", "run_id")))
        .select("run_id", "idx")
    )
    keyed = present.join(order, on="run_id")
    per_key = Window.partitionBy(*KEY).orderBy("idx")
    marked = keyed.withColumn("next_idx", F.lead("idx").over(per_key)).withColumn(
        "is_first", F.row_number().over(per_key) == 1
    )
    counts = marked.groupBy("idx").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(F.col("is_first"), 1)).alias("new_keys"),
    )
    gone = (
        marked.filter(F.col("next_idx").isNull() | (F.col("next_idx") > F.col("idx") + 1))
        .select((F.col("idx") + 1).alias("idx"))
        .groupBy("idx")
        .agg(F.count(F.lit(1)).alias("gone_keys"))
    )
    return (
        order.join(counts, on="idx")
        .join(gone, on="idx", how="left")
        .select(
            "run_id",
            F.col("present").cast("bigint").alias("present"),
            F.col("new_keys").cast("bigint").alias("new_keys"),
            F.coalesce(F.col("gone_keys"), F.lit(0)).cast("bigint").alias("gone_keys"),
        )
    )


def approx_distinct_keys_per_run(prices: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per run (mergeable sketches, no distinct shuffle)."""
    key = F.concat_ws("\u0001", F.col("sku"), F.col("ean"))
    return (
        prices.filter(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(F.approx_count_distinct(key, rsd).cast("bigint").alias("skus_approx"))
    )


def approx_category_price_quantiles(
    catalog: DataFrame, bridge: DataFrame, categories: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of current prices per top-level category.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error ``1 / accuracy``), so a large category never gathers its prices in
    one place.  ``n`` is exact.
    """
    priced = catalog.filter(F.col("price").isNotNull()).select(*KEY, "price").dropDuplicates(KEY)
    joined = priced.join(key_level1(bridge, categories), on=KEY)
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return joined.groupBy("level1").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "level1",
        F.col("n").cast("bigint").alias("n"),
        F.col("q")[0].cast("decimal(18,4)").alias("p50"),
        F.col("q")[1].cast("decimal(18,4)").alias("p90"),
    )


def check_constraints(
    products: DataFrame, prices: DataFrame, runs: DataFrame, categories: DataFrame, bridge: DataFrame
) -> DataFrame:
    """One row per value that breaks a key or reference rule of the stored tables.

    References are checked after rows are counted per key.  An anti join would be
    moved before the count and sort every price row; the outer join stays after it.
    """
    kp = F.concat_ws("|", F.coalesce(F.col("sku"), F.lit("")), F.coalesce(F.col("ean"), F.lit("")))

    def dup(df: DataFrame, rule: str, table: str, key_cols: list[str], key_text) -> DataFrame:
        return (
            df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
            .select(F.lit(rule).alias("rule"), F.lit(table).alias("table"), key_text.alias("key"), "n")
        )

    def unmatched(df: DataFrame, known: DataFrame, key_cols: list[str]) -> DataFrame:
        counts = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("n"))
        marked = known.distinct().withColumn("known", F.lit(True))
        return counts.join(marked, on=key_cols, how="left").filter(F.col("known").isNull())

    key_null = (
        products.filter(F.col("sku").isNull() | F.col("ean").isNull())
        .groupBy("sku", "ean").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("products_key_null").alias("rule"), F.lit("products").alias("table"), kp.alias("key"), "n")
    )
    product_keys = products.select(*KEY)
    orphan_prices = (
        unmatched(prices, product_keys, KEY)
        .select(F.lit("price_orphan").alias("rule"), F.lit("prices").alias("table"), kp.alias("key"), "n")
    )
    orphan_links = (
        unmatched(bridge, product_keys, KEY)
        .select(F.lit("link_orphan_key").alias("rule"), F.lit("product_categories").alias("table"), kp.alias("key"), "n")
    )
    cat_ids = categories.select(F.col("id").alias("category_id"))
    orphan_cats = (
        unmatched(bridge, cat_ids, ["category_id"])
        .select(F.lit("link_orphan_category").alias("rule"), F.lit("product_categories").alias("table"),
                F.col("category_id").cast("string").alias("key"), "n")
    )
    parts = [
        key_null,
        dup(products, "products_key_dup", "products", KEY, kp),
        dup(runs, "runs_id_dup", "runs", ["id"], F.col("id").cast("string")),
        dup(categories, "category_path_dup", "categories", ["category_path"], F.col("category_path")),
        dup(categories, "category_id_dup", "categories", ["id"], F.col("id").cast("string")),
        orphan_prices,
        orphan_links,
        orphan_cats,
        dup(bridge, "link_dup", "product_categories", [*KEY, "category_id"],
            F.concat_ws("|", kp, F.col("category_id").cast("string"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", "table", "key", F.col("n").cast("bigint").alias("n"))


def price_extremes(prices: DataFrame, latest: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Per key: lowest and highest non-null price over the trailing period and the latest price.

    ``at_low`` tells whether the latest price equals the period's low, the
    usual "best price in N days" flag of a price tracker.  The period bounds
    reach the scan; min and max aggregate partially before the shuffle.
    """
    rows = prices.filter(
        F.col("price").isNotNull()
        & (F.col("timestamp") >= ts_lit(days_before(as_of, days)))
        & (F.col("timestamp") <= ts_lit(as_of))
    )
    span = rows.groupBy(*KEY).agg(
        F.min("price").alias("low"), F.max("price").alias("high"), F.count(F.lit(1)).alias("samples")
    )
    current = latest.filter(F.col("timestamp") <= ts_lit(as_of)).select(*KEY, F.col("price").alias("current_price"))
    out = span.join(current, on=KEY, how="left")
    return out.select(
        *KEY, "low", "high", "current_price",
        F.coalesce(F.col("current_price") == F.col("low"), F.lit(False)).alias("at_low"),
        F.col("samples").cast("bigint").alias("samples"),
    )


def delisted_products(products: DataFrame, runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Products the latest run with prices did not see, with how many such runs they missed.

    A product missed the runs with prices after ``last_seen``, which need not be
    the time of such a run itself.  The run times, a few a day, are gathered once
    and counted in place.  Products never seen (null ``last_seen``) missed every run.
    """
    with_rows = prices.filter(F.col("run_id").isNotNull()).select("run_id").distinct()
    loaded = runs.select(F.col("id").alias("run_id"), "timestamp").join(with_rows, on="run_id", how="left_semi")
    stamps = sorted(row["micros"] for row in loaded.select(F.unix_micros("timestamp").alias("micros")).collect())
    seen = products.groupBy(*KEY).agg(F.max("last_seen").alias("last_seen"))
    after = F.filter(F.lit(stamps).cast("array<bigint>"), lambda t: F.col("last_seen").isNull() | (t > F.unix_micros("last_seen")))
    counted = seen.select(*KEY, "last_seen", F.size(after).cast("bigint").alias("missed_runs"))
    return counted.filter(F.col("last_seen").isNull() | (F.col("missed_runs") > 0))


def price_drop_alerts(prices: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Keys whose latest price is below their low of the period, for deal notifications.

    Over the rows with ``as_of - days <= timestamp <= as_of``: a key alerts
    when its latest row (greatest ``(timestamp, run_id)``, null run id lowest)
    has a non-null price below the lowest non-null price of its rows at
    earlier timestamps in the period.  Rows are first reduced per
    ``(K, timestamp, run_id)`` with a partial aggregation; one per-key window
    then finds the latest position and the low before it.
    """
    rows = prices.filter(
        (F.col("timestamp") >= ts_lit(days_before(as_of, days))) & (F.col("timestamp") <= ts_lit(as_of))
    )
    at = rows.groupBy(*KEY, "timestamp", "run_id").agg(
        F.max("price").alias("price"), F.min("price").alias("low_at")
    ).withColumn("_t", F.unix_micros("timestamp"))
    by_time = Window.partitionBy(*KEY).orderBy("_t")
    newest = Window.partitionBy(*KEY).orderBy(F.col("_t").desc(), F.col("run_id").desc_nulls_last())
    marked = (
        at.repartition(*KEY)
        .withColumn("previous_low", F.min("low_at").over(by_time.rangeBetween(Window.unboundedPreceding, -1)))
        .withColumn("is_latest", F.row_number().over(newest) == 1)
    )
    alerts = marked.filter(
        F.col("is_latest") & F.col("price").isNotNull() & F.col("previous_low").isNotNull()
        & (F.col("price") < F.col("previous_low"))
    )
    pct = (F.col("price") - F.col("previous_low")).cast("double") / F.col("previous_low").cast("double") * 100.0
    return alerts.select(
        *KEY, "price", "previous_low", F.when(F.col("previous_low") != 0, pct).alias("below_low_pct"),
        "timestamp", "run_id",
    )


def category_price_index(
    prices: DataFrame, bridge: DataFrame, categories: DataFrame, first_day, last_day
) -> DataFrame:
    """Per top-level category and UTC midnight, the median of its keys' current prices.

    A key's current price at midnight ``d`` is the price of its latest row at
    or before ``d`` (by ``(timestamp, run_id)``, null run id lowest); keys whose
    current price is null do not count, and each key counts once per distinct
    ``level1`` it links to.  Rows are reduced to the last row per key and day,
    carried forward over the key's days with one per-key window (one row per
    day), and only then joined to categories; the median is exact.
    """
    from ..functions.timefmt import epoch_day, epoch_day_ceil
    from .prices import recency

    d0, d1 = epoch_day(first_day), epoch_day(last_day)
    rows = prices.filter(F.col("timestamp") <= ts_lit(last_day))
    daily = rows.groupBy(*KEY, epoch_day_ceil(F.col("timestamp")).alias("day")).agg(
        F.max(F.struct(recency().alias("o"), F.col("price"))).alias("m")
    ).select(*KEY, F.greatest(F.col("day"), F.lit(d0)).alias("day"), "m")
    # Rows before the first day all fall into the first day; keep the latest.
    daily = daily.groupBy(*KEY, "day").agg(F.max("m").alias("m")).select(*KEY, "day", F.col("m.price").alias("price"))
    by_day = Window.partitionBy(*KEY).orderBy("day")
    spans = daily.withColumn("next_day", F.lead("day").over(by_day))
    last = F.coalesce(F.col("next_day") - 1, F.lit(d1))
    current = spans.select(*KEY, "price", F.explode(F.sequence(F.col("day"), last)).alias("day")).filter(
        F.col("price").isNotNull()
    )
    joined = current.join(key_level1(bridge, categories), on=KEY)
    out = joined.groupBy("level1", "day").agg(
        F.count(F.lit(1)).alias("n"), F.percentile(F.col("price").cast("double"), 0.5).alias("median_price")
    )
    return out.select(
        "level1", F.timestamp_seconds(F.col("day").cast("bigint") * 86400).alias("day"),
        F.col("n").cast("bigint").alias("n"), "median_price",
    )
