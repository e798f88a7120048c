import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelab.llm import nn_descent, queries
from pricelab.llm.storage import table


def exact(rows, asks, k=10):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = {}
    for i in np.flatnonzero([asks(r) for r in ids]):
        d = np.sqrt(((vectors - vectors[i]) ** 2).sum(1))
        order = [j for j in np.lexsort((ids, d)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), pytest.approx(d[j], abs=1e-9)) for j in order]
    return out


def results(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r[0], r[1])):
        assert r[1] == len(out.setdefault(r[0], [])) + 1
        out[r[0]].append((r[2], r[3]))
    return out


def test_recall_over_the_vectors(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = table(spark, tables, "embeddings").select("vec_id", "embedding").collect()
    truth, got = exact(rows, lambda i: i % 100 == 0), results(queries.nearest_vectors(spark, tables))
    assert got.keys() == truth.keys() and all(len(v) == 10 for v in got.values())
    assert np.mean([len({x[0] for x in got[q]} & {x[0] for x in truth[q]}) / 10 for q in truth]) >= 0.9


def test_recall_with_many_vectors_and_an_outlier(spark):
    draw = np.random.default_rng(3)
    # Made up for the test: points around 200 centres, one of them a thousand times as far out as the others.
    points = draw.normal(size=(200, 16))[draw.integers(0, 200, 12_000)] + draw.normal(size=(12_000, 16)) * 0.3
    points[77] *= 1000
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    truth, got = exact(rows, lambda i: i % 100 == 77), results(nn_descent.nearest(df, F.col("vec_id") % 100 == 77))
    assert np.mean([len({x[0] for x in got[q]} & {x[0] for x in truth[q]}) / 10 for q in truth]) >= 0.9


def test_odd_vectors_copies_and_ties(spark):
    # Made up for the test: many equal vectors, ties, and vectors that take no part.
    good = [(i, [float(i % 3 + 1), 0.0]) for i in range(60)] + [(100 + i, [float(i), 5.0]) for i in range(8)]
    bad = [(200, None), (201, [0.0, 0.0]), (202, [1.0, None]), (203, [float("nan"), 1.0]), (204, [float("inf"), 1.0]), (205, []), (206, [1.0]), (207, [1.0, 2.0, 3.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(good + bad + good[:3], "vec_id long, embedding array<float>")
    assert results(nn_descent.nearest(df, F.col("vec_id") % 5 == 0)) == exact(good, lambda i: i % 5 == 0)
    few = spark.createDataFrame(good[:4], "vec_id long, embedding array<float>")
    assert results(nn_descent.nearest(few, F.lit(True))) == exact(good[:4], lambda i: True)
    assert nn_descent.nearest(df.limit(0), F.lit(True)).collect() == []
