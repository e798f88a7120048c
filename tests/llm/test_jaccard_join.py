import random
from itertools import combinations

import pytest

from pricelab.llm import jaccard_join


def by_hand(rows, width=4, percent=85):
    lower = {i: i + 32 for i in range(65, 91)}
    sets = {}
    for i, text in rows:
        words = (text or "").translate(lower).replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(sets, 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= percent * len(sets[i] | sets[j]):
            a, b = sorted((top(i), top(j)))
            parent[b] = a
    return {i: (len(s), top(i)) for i, s in sets.items()}


def results(df, **options):
    return {r.id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(df, **options).collect()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(500)}"
    return words


@pytest.mark.parametrize("width, percent, sketch", [(4, 85, 1024), (5, 80, 64)])
def test_chains_and_near_copies_equal_all_pairs(spark, monkeypatch, width, percent, sketch):
    # Made up for the test: families of texts, each text an edited copy of an earlier one, and a passage that most texts hold.
    monkeypatch.setattr(jaccard_join, "SKETCH", sketch)
    rng = random.Random(width)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for family in range(8):
        own = [edited(rng, [f"w{rng.randrange(500)}" for _ in range(rng.choice([6, 40, 150]))], 0)]
        for _ in range(30):
            own.append(edited(rng, rng.choice(own), rng.choice([0, 1, 1, 2, 3, 5])))
        texts += [w + passage * (family % 3) for w in own]
    rows = list(enumerate([" ".join(t) for t in texts] + [None, "", " \n", "one", "ONE", "two words", "two  words\n", "a b c", "b a c"]))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert results(df, width=width, percent=percent) == by_hand(rows, width, percent)


def test_documents_equal_all_pairs(spark, documents):
    rows = [(r.doc_id, r.text) for r in documents]
    assert results(spark.createDataFrame(rows, "doc_id long, text string")) == by_hand(rows)


def test_empty_null_and_repeated_rows(spark):
    df = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (5, "a b c d e")], "doc_id long, text string")
    assert results(df) == {4: (2, 4), 5: (2, 4)}
    assert results(df.limit(0)) == {}
