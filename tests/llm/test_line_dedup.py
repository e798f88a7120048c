import numpy as np

from pricelab.llm import line_dedup
from pricelab.llm.perfect_hash import Numbering, build

BLANKS = " \t\n\x0b\x0c\r"

# Made up for the test: short lines, blanks of several kinds, letters that only Unicode rules would lower-case.
ODD = [
    (1, "A shared line here\nown line number one\n"), (2, "  a SHARED line here\t\nown line number two"), (3, None), (4, ""),
    (5, "short\nshort"), (6, "short"), (7, "ÄÖÜäöüÄÖÜ "), (8, "ÄÖÜäöüÄÖÜÄ"), (9, "äöüäöüäöüä"), (10, "ÄÖÜäöüÄÖÜÄ"),
    (11, "twice in one text\ntwice in one text"), (12, "nbsp stays here "), (13, "nbsp stays here"), (14, "\n\n\n"),
    (15, "a shared line here\n" * 3000),
]


def by_hand(rows):
    lower = {i: i + 32 for i in range(65, 91)}
    key = lambda line: line.strip(BLANKS).translate(lower)
    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def results(df):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in df.collect()}


def test_odd_texts_equal_a_plain_version(spark):
    df = spark.createDataFrame(ODD, "doc_id long, text string").repartition(4)
    assert results(line_dedup.dedup_lines(df)) == by_hand(ODD)


def test_documents_equal_a_plain_version_with_small_shards_and_copies(spark, documents, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 100)
    monkeypatch.setattr(line_dedup, "PROBES_PER_COPY", 20)
    rows = [(r.doc_id, r.text) for r in documents]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert results(line_dedup.dedup_lines(df)) == by_hand(rows)


def test_nulls_repeats_and_clashing_names(spark):
    rows = [(None, "a line without an id", 1), (1, "a line without an id", 2), (2, "twice the same row", 3), (2, "twice the same row", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_lines int")
    got = sorted(line_dedup.dedup_lines(df).collect(), key=str)
    assert [r.n_dropped for r in got] == [0, 0, 0, 0] and len(got) == 4
    assert line_dedup.dedup_lines(df.limit(0)).collect() == []


def test_numbering_is_minimal_and_perfect():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2**63, (2, 50_000)).astype(np.uint64)
    a[:2000] = 7  # equal first halves still get numbers of their own
    index = Numbering(*build(a, b))
    assert sorted(index.of(a, b)) == list(range(50_000))
    assert len(index.bits) * 8 < 6 * len(a)
