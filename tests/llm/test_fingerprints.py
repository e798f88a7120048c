import base64
import math
from collections import Counter

import numpy as np

from pricelab.llm import fingerprints as fp


def test_entropy_equals_a_plain_version():
    data = np.random.default_rng(1).integers(97, 105, 500).astype(np.uint8)
    data[100:140] = 97
    steps = fp.entropy_steps(data)
    for k in range(len(data) - fp.WIDTH + 1):
        counts = Counter(data[k : k + fp.WIDTH].tolist()).values()
        entropy = 1 - sum(n * math.log2(n) for n in counts) / (fp.WIDTH * math.log2(fp.WIDTH))
        assert abs(steps[k] - entropy * (fp.STEPS - 1)) <= 1


def test_a_text_has_the_same_features_alone_and_among_others(spark, documents):
    ranks = np.random.default_rng(2).permutation(fp.STEPS)
    texts = [None, "", "a", "short text", "x" * 1000, "ab" * 500, *[r.text for r in documents]]
    together = fp.filters(texts, ranks)
    assert together == [fp.filters([t], ranks)[0] for t in texts]
    assert all(together) and together[0] == together[1]


def test_halves_are_found_and_other_texts_are_not(spark, documents):
    texts = [r.text for r in documents if r.text and len(r.text) > 200]
    rows = [(k, t, t[: len(t) // 2] + o[: len(t) // 2], o) for k, (t, o) in enumerate(zip(texts, texts[1:] + texts[:1]))]
    df = spark.createDataFrame(rows, "id long, text string, edited string, other string").repartition(3)
    ranks = fp.entropy_ranks(df)
    assert sorted(ranks) == list(range(fp.STEPS))
    for name in ("text", "edited", "other"):
        df = fp.fingerprint(df, ranks, name, f"of_{name}")
    got = df.select(fp.likeness("of_text", "of_edited").alias("near"), fp.likeness("of_text", "of_other").alias("far"), fp.likeness("of_text", "of_text").alias("same")).collect()
    assert all(r.same == 1 and 0 <= r.far <= 1 for r in got)
    assert sum(r.near > r.far + 0.1 for r in got) >= 0.97 * len(got)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a text of more than one run", "x"), (3, "a text of more than one run", "x")], "id long, text string, fingerprint string")
    ranks = fp.entropy_ranks(df)
    rows = fp.fingerprint(df, ranks).orderBy("id").collect()
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint == rows[3].fingerprint
    assert len(base64.b64decode(rows[2].fingerprint)) == fp.BITS // 8
    assert fp.fingerprint(df.limit(0), fp.entropy_ranks(df.limit(0))).collect() == []
    lone = df.selectExpr("fingerprint AS a", "CAST(NULL AS string) AS b").select(fp.likeness("a", "b").alias("n")).first()
    assert lone.n == 0
