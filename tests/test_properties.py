"""Property tests: generated histories against brute-force Python versions of the rules."""

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelab import schemas
from pricelab.operators import prices as px
from pricelab.operators import volatility as vol

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 1, tzinfo=UTC)
AS_OF = dt.datetime(2026, 11, 30, tzinfo=UTC)

row = st.tuples(
    st.sampled_from(["1", "2", "3"]),                      # sku
    st.sampled_from(["a", ""]),                            # ean
    st.one_of(st.none(), st.sampled_from([Decimal("0"), Decimal("9.99"), Decimal("10"), Decimal("12.5"), Decimal("0.001")])),
    st.integers(min_value=40, max_value=58),               # half-days after T0; 58 is exactly as_of
    st.one_of(st.none(), st.integers(min_value=1, max_value=3)),  # run id
    st.one_of(st.none(), st.booleans()),                   # available
)
histories = st.lists(row, min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def to_df(spark, rows, partitions=None):
    data = [(s, e, p, p, a, T0 + dt.timedelta(hours=12 * h), r) for s, e, p, h, r, a in rows]
    df = spark.createDataFrame(data, schemas.struct_type(schemas.PRICES))
    return df.repartition(partitions) if partitions else df


def brute_changes(rows):
    by_key = defaultdict(list)
    for s, e, p, h, r, a in rows:
        by_key[(s, e)].append((h, r, p))
    out = []
    for (s, e), obs in by_key.items():
        times = sorted({h for h, _, _ in obs})
        rep = {}
        for t in times:
            vals = [p for h, _, p in obs if h == t and p is not None]
            rep[t] = max(vals) if vals else None
        for h, r, p in obs:
            earlier = [t for t in times if t < h]
            if p is None or not earlier:
                continue
            old = rep[max(earlier)]
            if old is not None and old != p:
                pct = None if old == 0 else (float(p) - float(old)) / float(old) * 100
                out.append((s, e, old, p, pct, h, r))
    return sorted(out, key=repr)


def spark_changes(df):
    out = []
    for r in px.backfill_price_changes(df).collect():
        h = round((r.timestamp.replace(tzinfo=UTC) - T0).total_seconds() / 43200)
        out.append((r.sku, r.ean, r.old_price, r.new_price, r.change_percent, h, r.run_id))
    return sorted(out, key=repr)


@SETTINGS
@given(histories, st.integers(min_value=1, max_value=5))
def test_changes_match_brute_force_and_ignore_partitioning(spark, rows, parts):
    expected = brute_changes(rows)
    assert spark_changes(to_df(spark, rows)) == expected
    assert spark_changes(to_df(spark, rows, parts)) == expected


def brute_latest(rows):
    best = {}
    for s, e, p, h, r, a in rows:
        order = (h, r is not None, r or 0, p is not None, p or 0, a is not None, bool(a))
        if (s, e) not in best or order > best[(s, e)][0]:
            best[(s, e)] = (order, p, a, h, r)
    return sorted(((k[0], k[1], v[1], v[2], v[3], v[4]) for k, v in best.items()), key=repr)


@SETTINGS
@given(histories)
def test_latest_matches_brute_force(spark, rows):
    got = []
    for r in px.latest_prices(to_df(spark, rows, 3)).collect():
        h = round((r.timestamp.replace(tzinfo=UTC) - T0).total_seconds() / 43200)
        got.append((r.sku, r.ean, r.price, r.available, h, r.run_id))
    assert sorted(got, key=repr) == brute_latest(rows)


def half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def brute_volatility(rows, windows=(7, 30), min_sample=3):
    out = {}
    for w in windows:
        lo = AS_OF - dt.timedelta(days=w)
        groups = defaultdict(list)
        for s, e, p, h, r, a in rows:
            t = T0 + dt.timedelta(hours=12 * h)
            if p is not None and lo <= t <= AS_OF:
                groups[(s, e)].append(p)
        for k, ps in groups.items():
            n = len(ps)
            if n < min_sample:
                continue
            mean = sum(ps) / Decimal(n)
            var = sum((p - mean) ** 2 for p in ps) / Decimal(n - 1)
            sd = Decimal(math.sqrt(var)) if var > 0 else Decimal(0)
            cv = None if mean == 0 else half_up(Decimal(float(sd) / float(mean)), 6)
            out[(k[0], k[1], w)] = (half_up(sd, 6), half_up(mean, 6), cv, n)
    return out


@SETTINGS
@given(histories)
def test_volatility_matches_brute_force(spark, rows):
    got = {
        (r.sku, r.ean, r.window_days): (r.stddev_price, r.mean_price, r.cv, r.sample_size)
        for r in vol.compute_volatility(to_df(spark, rows, 2), AS_OF, windows=(7, 30), min_sample=3).collect()
    }
    expected = brute_volatility(rows)
    assert got.keys() == expected.keys()
    for k, (sd, mean, cv, n) in expected.items():
        g = got[k]
        assert (g[1], g[3]) == (mean, n)
        assert abs(g[0] - sd) <= Decimal("0.000001")
        assert (g[2] is None) == (cv is None) and (cv is None or abs(g[2] - cv) <= Decimal("0.000001"))


def test_jobs_do_not_depend_on_shuffle_partitions(spark):
    from pricelab import jobs

    from .conftest import tables_dir

    names = ["latest_prices", "backfill_price_changes", "compute_volatility", "availability_changes",
             "catalog_churn_by_run", "dedupe_products", "flatten_skus", "price_drop_alerts"]
    results = {}
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        results[partitions] = {
            n: sorted(map(repr, getattr(jobs, n)(spark, tables_dir("odd")).collect())) for n in names
        }
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for n in names:
        assert results["3"][n] == results["17"][n], n
