import hashlib

import pytest
from tokenizers import Tokenizer

from pricelab.llm import bpe, queries

# Made up for the test: repeated letters, marks, rare and unassigned characters, written-out special tokens.
ODD = [
    None, "", " \n", "a", "aaaaaaaaaaaaa a\n\tb", "x<|endoftext|>y<|startoftext|>", "ΑΣ Σ İstanbul ǅ", "日本語 テスト 😀😀",
    "l'été 've'll's", "՘ab", "éa ́b", "hahahahaha", "." * 50, "word " * 20000, "\x1c\x85\xa0x", "same", "same",
]


@pytest.fixture(scope="module")
def definition():
    return queries.tokenizer_definition()


def test_ids_equal_the_library(spark, definition, documents):
    texts = ODD + [r.text for r in documents]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(df, definition), definition).collect()}
    library = Tokenizer.from_str(definition)
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == expected, text
        assert got[i].decoded == library.decode(expected, skip_special_tokens=False)


def test_query_digests(spark, tables_dir, definition, documents):
    library = Tokenizer.from_str(definition)
    rows = {r.doc_id: r for r in queries.encoded_documents(spark, tables_dir).collect()}
    assert len(rows) == len(documents)
    for d in documents[:50]:
        ids = library.encode(d.text or "", add_special_tokens=False).ids
        assert rows[d.doc_id].n_tokens == len(ids)
        assert rows[d.doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_ids_outside_the_vocabulary_are_left_out(spark, definition):
    cat = Tokenizer.from_str(definition).encode("cat", add_special_tokens=False).ids
    df = spark.createDataFrame([(0, [-1, *cat, 10**8, None]), (1, None), (2, []), (3, cat * 2)], "k int, ids array<int>")
    assert [r.decoded for r in bpe.decode(df, definition).orderBy("k").collect()] == ["cat</w>", "", "", "cat</w> cat</w>"]


def test_empty_table_and_clashing_column(spark, definition):
    empty = spark.createDataFrame([], "ids string, text string")
    assert bpe.encode(empty, definition).collect() == []
    one = spark.createDataFrame([("old", "cat", 7)], "ids string, text string, decoded int")
    row = bpe.decode(bpe.encode(one, definition), definition).first()
    assert row.decoded == "cat</w>" and len(row.ids) == 1
