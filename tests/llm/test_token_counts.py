import os
import random

import pytest

from pricelab.llm import token_counts
from pricelab.llm.token_counts import Tree, piece_counts

KIND = "doc_id long, text string, edits array<struct<start: long, length: long, replacement: string>>"


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_edited_trees_equal_whole_texts(ranks, monkeypatch):
    # Made up for the test: texts of the signs on which splitting depends, in blocks of few pieces.
    monkeypatch.setattr(token_counts, "BLOCK_PIECES", 3)
    counts, rng = piece_counts(ranks), random.Random(3)
    signs = [" ", "  ", "\n", "'", "'r", "e", "'re", "ll", "a", "word", "12", "!", "é", "日本", "'s", "\t "]
    some = lambda most: "".join(rng.choice(signs) for _ in range(rng.randrange(most)))
    for _ in range(400):
        text = some(60)
        tree = Tree.of(counts, text)
        for _ in range(8):
            start, length, new = rng.randrange(len(text) + 3), rng.choice([0, 0, 1, 2, 10, 80]), some(8)
            tree.replace(start, length, new)
            text = text[:start] + new + text[start + length :]
            assert "".join(tree.blocks) == text
            assert tree.tokens[1] == len(counts.encoding.encode_ordinary(text))
            assert tree.chars[1] == len(text)


def test_documents(spark, ranks, documents):
    rng = random.Random(1)
    rows = [(d.doc_id, d.text, [(rng.randrange(len(d.text or "") + 1), 5, "new words"), (3, 2, None)]) for d in documents]
    rows += [(-1, None, [(0, 0, "ab")]), (-2, "", None), (-3, "abc", [None, (-5, None, "x"), (99, 99, "y")]), (-3, "abc", [])]
    df = spark.createDataFrame(rows, KIND)
    done = token_counts.with_edits(token_counts.with_tree(df, ranks), ranks)
    encoding = piece_counts(ranks).encoding
    got = done.select("doc_id", token_counts.token_count().alias("n"), token_counts.text_of().alias("t")).collect()
    assert sorted(r.t for r in got if r.doc_id < 0) == ["", "ab", "abc", "xabcy"]
    assert len(got) == len(rows) and all(r.n == len(encoding.encode_ordinary(r.t)) for r in got)
    assert token_counts.with_edits(token_counts.with_tree(df.limit(0), ranks), ranks).collect() == []
