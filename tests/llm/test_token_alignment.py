import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricelab.llm import token_alignment
from pricelab.llm.queries import tokenizer_definition

# Made up for the test: white space of all kinds, marks that tokenizers use themselves, long and repeated stretches.
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b ", "a\n\n  b", "a \n b\n", "\n", "x\x1c y\x1f  z", "a  b 　c", "▁", "a ▁b", "<unk> <s> </s>",
    "<|endoftext|> and <0x0A>", "\x00 nul", "Grüße, 你好 世界 👩‍👩‍👧 ok", "it's  they're", "word " * 3000, "x" * 5000, "ab" * 2000 + " ab", "same text", "same text", "﻿ mark", "é é",
]


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return tokenizer_definition("byte_bpe_50k.json"), file.read()


def tokens_by_hand(text, files, made={}):
    """Ids and bytes of both tokenizers for the whole text at once."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    if not made:
        made["a"], made["b"] = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
        made["a"].encode_special_tokens = True
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        made["back"] = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    if not text:
        return [], []
    whole = (" " + text).encode()
    a = [(i, bytes(made["back"][c] for c in made["a"].id_to_token(i))) for i in made["a"].encode(" " + text, add_special_tokens=False).ids]
    piece = lambda i: bytes([int(made["b"].id_to_piece(i)[3:5], 16)]) if made["b"].is_byte(i) else made["b"].id_to_piece(i).replace("▁", " ").encode()
    b = [(i, piece(i)) for i in made["b"].encode(text)]
    return (a, b) if b"".join(x for _, x in a) == whole == b"".join(x for _, x in b) else ([], [])


def spans(tokens):
    out, at = [], 0
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def by_hand(texts, files):
    both = [tuple(map(spans, tokens_by_hand(t, files))) for t in texts]
    # Every token is a few hundred bytes long at most, so only near ones can overlap.
    links = []
    for a, b in both:
        owner = {}
        for k, (i, start, stop) in enumerate(b):
            owner.update(dict.fromkeys(range(start, stop), k))
        links.append([(i, b[k][0]) for i, start, stop in a for k in sorted({owner[x] for x in range(start, stop)})])
    counts = Counter(pair for row in links for pair in row)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    rows = []
    for (a, b), linked in zip(both, links):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = []
        for start, stop in zip([0, *cuts], cuts):
            sides = (",".join(str(i) for i, s, e in side if start <= s and e <= stop) for side in ((a, b) if len(cuts) < 400 else ()))
            groups.append("|".join(sides))
        rows.append((len(a), len(b), len(cuts), len(linked), sum(counts[p] == best[p[1]] for p in linked), sum(counts[p] for p in linked), ";".join(groups) if len(cuts) < 400 else None))
    return rows


def compare(spark, texts, files, parts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(parts)
    found = token_alignment.with_link_counts(token_alignment.align(df, *files)).collect()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found}
    expected = by_hand(texts, files)
    assert len(found) == len(texts)
    for k, row in enumerate(expected):
        assert got[k][:6] == row[:6], texts[k]
        assert row[6] is None or got[k][6] == row[6], texts[k]


def test_odd_texts_equal_a_plain_version(spark, files):
    compare(spark, ODD, files, 3)


def test_documents_equal_a_plain_version_while_forgetting(spark, documents, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "KNOWN_STRETCHES", 100)
    compare(spark, [r.text for r in documents], files, 4)


def test_groups_are_cut_at_every_common_end():
    assert token_alignment.cut_at_common_ends([1, 3, 4, 9], [2, 3, 5, 6, 9]) == [(0, 2, 0, 2), (2, 4, 2, 5)]
    assert token_alignment.cut_at_common_ends(list(range(1, 2001)), list(range(1, 2001))) == [(k, k + 1, k, k + 1) for k in range(2000)]
    assert token_alignment.cut_at_common_ends([5], [1, 2, 5]) == [(0, 1, 0, 3)]


def test_stretches_with_tokens_of_equal_sizes_are_cut_once(files, monkeypatch):
    cut, plain = [], token_alignment.cut_at_common_ends
    monkeypatch.setattr(token_alignment, "cut_at_common_ends", lambda a, b: cut.append((tuple(a), tuple(b))) or plain(a, b))
    found = token_alignment.Aligner(*files).align(["the cat and the dog", "the man and the car"], 0)
    assert [row["n_groups"] for row in found.to_pylist()] == [5, 5]
    assert len(cut) == len(set(cut))


def test_empty_tables_and_clashing_names(spark, files):
    df = spark.createDataFrame([("a b", 7, "kept"), (None, 8, "kept too")], "text string, n_a int, run string")
    found = token_alignment.with_link_counts(token_alignment.align(df, *files)).orderBy("n_a").collect()
    assert [(r.n_a, r.run) for r in found] == [(0, "kept too"), (2, "kept")]
    assert token_alignment.with_link_counts(token_alignment.align(df.filter(F.lit(False)), *files)).collect() == []
