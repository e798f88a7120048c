import random
from collections import Counter

import pytest

from pricelab.llm import decontaminate


def grams(text, width=5):
    words = (text or "").lower().split()
    width = min(width, len(words))
    return [tuple(words[k : k + width]) for k in range(len(words) - width + 1)] if words else []


def by_hand(docs, items, least=0.8):
    """Best similarity of each document and item over all windows as long as the item."""
    found = {}
    for i, text in docs:
        own = grams(text)
        for j, item in items:
            other = Counter(grams(item))
            size = min(sum(other.values()), len(own))
            for k in range(len(own) - size + 1) if other and own else ():
                window = Counter(own[k : k + size])
                score = sum((window & other).values()) / sum((window | other).values())
                if score >= least and score > found.get((i, j), (0,))[0]:
                    found[i, j] = score, k
    return {key: (round(score, 9), k) for key, (score, k) in found.items()}


def results(df, items):
    return {(r.id, r.item_id): (round(r.similarity, 9), r.start) for r in decontaminate.find_passages(df, items).collect()}


@pytest.mark.parametrize("block", [1 << 22, 50])
def test_changed_passages_equal_all_windows(spark, monkeypatch, block):
    # Made up for the test: passages set into other words whole, in capitals, with words changed, left out or repeated.
    monkeypatch.setattr(decontaminate, "BLOCK_SHINGLES", block)
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(300)}"
    items = [(j, " ".join(word() for _ in range(rng.choice([6, 15, 40, 59])))) for j in range(12)] + [(98, ""), (99, None)]
    docs = []
    for i in range(120):
        passage = rng.choice(items[:12])[1].split()
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            k = rng.randrange(len(passage))
            passage[k : k + 1] = rng.choice([[], [word()], [passage[k]] * 2])
        if i % 3 == 0:
            passage = [w.upper() for w in passage]
        around = [word() for _ in range(rng.choice([0, 30, 300]))]
        cut = rng.randrange(len(around) + 1)
        docs.append((i, " ".join(around[:cut] + passage + around[cut:])))
    docs += [(200, None), (201, ""), (202, "one two"), (203, " ".join([items[0][1]] * 500))]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    assert results(df, spark.createDataFrame(items, "item_id long, text string")) == by_hand(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert results(docs, items) == {(1, 1): (1.0, 0)}
    assert results(docs.limit(0), items) == {} and results(docs, items.limit(0)) == {}
