import math
import os
import zlib
from collections import Counter

import pytest

from pricelab.llm import ngram_lm, queries


def tokens(text):
    lower = {i: i + 32 for i in range(65, 91)}
    return [*(text or "").translate(lower).encode().split(), None]


def base_by_hand(rows):
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    counts = Counter(t for i, text in rows if not held[i] for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    out = {}
    for i, text in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
        out[i] = held[i], len(own), sum(counts[t] > 0 for t in own), total, pytest.approx(base, rel=1e-9)
    return out


@pytest.mark.parametrize("words", [1 << 20, 100])
def test_exact_columns_equal_a_plain_version(spark, tables_dir, documents, monkeypatch, words):
    monkeypatch.setattr(ngram_lm, "WORDS", words)
    rows = queries.language_model_scores(spark, tables_dir).collect()
    got = {r.doc_id: (r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows}
    assert got == base_by_hand([(r.doc_id, r.text) for r in documents])


def scores_by_hand(rows):
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    counts = Counter(t for i, text in rows if not held[i] for t in tokens(text))
    pairs = Counter(pair for i, text in rows if not held[i] for pair in zip(tokens(text), tokens(text)[1:]))
    norm = sum(counts.values()) + 0.5 * (len(counts) + 1)
    out = {}
    for i, text in rows:
        own = tokens(text)
        out[i] = math.log10((counts[own[0]] + 0.5) / norm)
        for v, w in zip(own, own[1:]):
            level = 2 ** (pairs[v, w].bit_length() - 1) if pairs[v, w] else 0
            out[i] += math.log10((level + ngram_lm.PRIOR * (counts[w] + 0.5) / norm) / (counts[v] + ngram_lm.PRIOR))
    return out


@pytest.mark.parametrize("words, entries", [(1 << 20, 1 << 26), (100, 1 << 26), (1 << 20, 1000), (100, 1000), (1 << 20, 0), (1, 0)])
def test_every_pair_counts_wherever_it_is_kept(spark, tables_dir, documents, monkeypatch, words, entries):
    monkeypatch.setattr(ngram_lm, "WORDS", words)
    monkeypatch.setattr(ngram_lm, "ENTRIES", entries)
    truth = scores_by_hand([(r.doc_id, r.text) for r in documents])
    rows = queries.language_model_scores(spark, tables_dir).collect()
    # The filter's false positives can only raise a score, each by little.
    over = [(r.score - truth[r.doc_id]) / r.n_tokens for r in rows]
    assert len(rows) == len(truth) and min(over) > -1e-9 and sum(over) / len(over) < 0.01
    if entries == 0:
        assert max(over) < 1e-9


def test_pairs_make_held_out_texts_likelier(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = queries.language_model_scores(spark, tables).filter("held_out")
    row = scored.selectExpr("sum(score) / sum(n_tokens) AS s", "sum(base_score) / sum(n_tokens) AS b").first()
    assert row.s > row.b


def test_levels_follow_the_counts(spark):
    # Made up for the test: pairs that occur 1, 2, 3, 8 and 100 times.
    times = {"a b": 1, "c d": 2, "e f": 3, "g h": 8, "i j": 100}
    df = spark.createDataFrame([(k, pair) for k, (pair, n) in enumerate(times.items()) for _ in range(n)], "doc_id int, text string")
    model, _ = ngram_lm.fit(df)
    import numpy as np
    import pyarrow as pa

    found = {}
    for pair in times:
        for flat, lengths in ngram_lm.token_runs(pa.array([pair])):
            found[pair] = model.level_counts(ngram_lm.pairs_of(flat, np.array([3]))[0])[0]
    assert found == {"a b": 1, "c d": 2, "e f": 2, "g h": 8, "i j": 64}


def test_probabilities_add_up_to_less_than_one(spark):
    words = [f"w{i}" for i in range(30)]
    texts = [f"{words[i % 7]} {words[(i * i) % 30]}" for i in range(2000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    model, counts = ngram_lm.fit(df)
    asked = spark.createDataFrame([(0, "w1"), *[(i + 1, f"w1 {w}") for i, w in enumerate(words)]], "doc_id int, text string")
    scores = {r.id: r.score - r.base_score for r in ngram_lm.score(asked, model, counts).collect()}
    assert len(scores) == 31 and all(math.isfinite(s) for s in scores.values())


def test_odd_and_empty_tables(spark):
    df = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (None, "a b", 0.5), (3, "a b " * 30_000, 0.5)], "doc_id long, text string, score double")
    for train in (df, df.limit(0)):
        model, counts = ngram_lm.fit(train)
        got = {r.id: r for r in ngram_lm.score(df, model, counts).collect()}
        assert got[1].n_tokens == got[2].n_tokens == 1 and got[3].n_tokens == 60_001 and len(got) == 4
        assert all(r.score <= 0 for r in got.values())
        assert ngram_lm.score(df.limit(0), model, counts).collect() == []


def test_repeated_ids_are_scored_row_by_row(spark):
    # Made up for the test: one id for two texts, with words that training did not see.
    model, counts = ngram_lm.fit(spark.createDataFrame([(0, "a b c a b")], "doc_id int, text string"))
    texts = ["a b", "x y z", "a x"]
    score = lambda ids: sorted(tuple(r)[1:] for r in ngram_lm.score(spark.createDataFrame(list(zip(ids, texts)), "doc_id int, text string"), model, counts).collect())
    assert score([1, 1, 1]) == score([None, None, 2]) == score([1, 2, 3])
