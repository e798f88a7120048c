"""Byte-pair encoding and decoding of whole texts.

The distinct words of a batch are laid out as one row of symbols with an index
from each merge's rank to all positions of its pair.  Ranks are applied in
ascending order, each to all its positions at once; a merge touches only the
index entries of the pairs it creates.  Texts are then put together from their
words' ids, so a word is encoded once however often it occurs; a worker keeps
what it has encoded for the texts that follow.

Results equal those of the ``tokenizers`` library for the same definition file
with ``add_special_tokens=False``.

* null text: no ids; empty text: no ids; no ids decode to the empty text;
* special tokens written out in a text become their ids, as in the library;
* an existing column named like the output is replaced, all others are kept.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import list_array, text_runs, utf8
#: Encoded runs that a worker keeps for later texts, about 200 bytes each.
KNOWN_RUNS = 150_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100 on."""
    spare = count(256)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def assigned(text: str) -> bool:
    """Whether Python's tables know every character."""
    return text.isascii() or not any(unicodedata.category(c) == "Cn" for c in set(text))


def lowered(text: str) -> str:
    """Composed and in lower case, letter by letter: a capital sigma never becomes a final one."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class WordBPE:
    """Encoder and decoder of one definition file: byte-level BPE with an end-of-word mark."""

    def __init__(self, definition: str):
        self.definition = definition
        spec = json.loads(definition)
        model = spec["model"]
        vocab = model["vocab"]
        mark = model["end_of_word_suffix"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in {**vocab, **self.specials}.items()}
        self.tokens = [names.get(i, "") for i in range(max(names) + 1)]
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")" if self.specials else r"(?!)()")
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + mark] for s in symbols], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([vocab[p[k]] for p in pairs], np.int64) for k in (0, 1))
        self.left, self.right = left, right
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        born = np.full(len(self.tokens), -1)
        born[self.made] = np.arange(len(pairs))
        if len(np.unique(self.made)) < len(pairs) or (np.maximum(born[left], born[right]) >= np.arange(len(pairs))).any():
            raise ValueError("every merge must make a token of its own from tokens made before it")
        keys = left * len(self.tokens) + right
        self.rank_of_key = np.argsort(keys)
        self.keys = keys[self.rank_of_key]
        self.forget()

    @cached_property
    def library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 where they never merge."""
        key = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of_key[at], -1)

    def split(self, text: str) -> list[str]:
        """The words of a text that holds no special token."""
        if not assigned(text):
            # Newer characters than Python's tables know: leave their case and class to the library.
            plain = self.library.normalizer.normalize_str(text)
            back = {s: b for b, s in enumerate(byte_symbols())}
            words = self.library.pre_tokenizer.pre_tokenize_str(plain)
            return [bytes(back[c] for c in w).decode() for w, _ in words]
        return self.pattern.findall(lowered(text))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each word."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"".join(raw), np.uint8)
        total = len(data)
        symbol = np.append(self.inner[data], -1)
        symbol[ends - 1] = self.final[data[ends - 1]]
        word = np.append(np.repeat(np.arange(len(raw)), lengths), -1)
        # Links to the symbols that remain on either side; the last slot stands for "none".
        after, before = np.arange(1, total + 2), np.arange(-1, total)
        after[ends - 1] = total
        before[ends - lengths] = total
        after[total] = before[total] = total

        index: dict[int, list] = defaultdict(list)
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            following = symbol[after[positions]]
            rank = self.ranks(symbol[positions], following)
            rank[following < 0] = -1
            order = np.argsort(rank, kind="stable")
            rank, positions = rank[order], positions[order]
            first = np.flatnonzero(np.diff(rank, prepend=-1))
            for r, start, stop in zip(rank[first].tolist(), first.tolist(), [*first[1:].tolist(), len(rank)]):
                if r not in index:
                    heapq.heappush(active, r)
                index[r].append(positions[start:stop])

        add(np.arange(total))
        while active:
            r = heapq.heappop(active)
            at = np.concatenate(index.pop(r))
            a, b = self.left[r], self.right[r]
            at = at[(symbol[at] == a) & (symbol[after[at]] == b)]
            if a == b:
                at = self._leftmost(np.sort(at), after)
            if not len(at):
                continue
            gone = after[at]
            symbol[at] = self.made[r]
            symbol[gone] = -1
            after[at] = after[gone]
            before[after[at]] = at
            before[total] = total
            ahead = before[at]
            ahead = ahead[(ahead < total) & (symbol[ahead] != self.made[r])]
            add(np.concatenate([at, ahead]))
        kept = symbol[:total] >= 0
        return symbol[:total][kept], np.bincount(word[:total][kept], minlength=len(raw))

    @staticmethod
    def _leftmost(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of overlapping pairs of one symbol, those that a pass from the left would merge."""
        taken, blocked = [], -1
        for p in at.tolist():
            if p != blocked:
                taken.append(p)
                blocked = after[p]
            else:
                blocked = -1
        return np.array(taken, np.int64)

    def forget(self) -> None:
        """Start with no runs known: ``ids`` holds their tokens in a row, ``sizes`` the number of each."""
        self.runs: dict[bytes, int] = defaultdict(count().__next__)
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def learn(self, runs: list[bytes]) -> None:
        """Encode runs of characters without white space; no token reaches across white space."""
        special = list(self.specials.values())
        index: dict[str, int] = defaultdict(count(len(special)).__next__)
        words, lengths = [], []
        text = b" ".join(runs).decode()
        plain = runs and assigned(text) and not self.special.search(text)
        for run in lowered(text).split(" ") if plain else ():
            found = self.pattern.findall(run)
            words.extend(map(index.__getitem__, found))
            lengths.append(len(found))
        for run in () if plain else runs:
            before = len(words)
            for k, piece in enumerate(self.special.split(run.decode())):
                words.extend([special.index(self.specials[piece])] if k % 2 else map(index.__getitem__, self.split(piece)))
            lengths.append(len(words) - before)
        ids, sizes = self.encode_words(list(index))
        ids, sizes = np.concatenate([np.array(special, np.int64), ids]), np.concatenate([np.ones(len(special), np.int64), sizes])
        ids, sizes = joined(ids.astype(np.int32), sizes, np.array(words, np.int64), np.array(lengths, np.int64))
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])

    def encode_batch(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        if len(self.runs) > KNOWN_RUNS:
            self.forget()
        known = len(self.runs)
        rows = [np.fromiter(map(self.runs.__getitem__, parts), np.int64, len(parts)) for parts in (utf8(t).split() for t in texts)]
        self.learn(list(islice(self.runs, known, None)))
        row = np.concatenate([np.zeros(0, np.int64), *rows])
        return joined(self.ids, self.sizes, row, np.fromiter(map(len, rows), np.int64, len(rows)))


def joined(values: np.ndarray, sizes: np.ndarray, picked: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the lists that ``picked`` names, out of ``values`` cut by ``sizes``, into lists of ``lengths`` members each."""
    size = sizes[picked]
    ends = np.cumsum(size)
    starts = (np.cumsum(sizes) - sizes)[picked]
    flat = np.arange(size.sum()) + np.repeat(starts - (ends - size), size)
    return values[flat], np.diff(np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(lengths)])])


@lru_cache(maxsize=2)
def coder(definition: str) -> WordBPE:
    return WordBPE(definition)


def encode(df: DataFrame, definition: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids`` (array<int>) with each text's token ids.

    ``definition`` is the content of the tokenizer's JSON file, so executors
    need no access to the file.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            for texts in text_runs(column):
                yield list_array(*coder(definition).encode_batch(texts), pa.int32())

    return df.withColumn(ids, encoded(F.col(text)))


def decode(df: DataFrame, definition: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` with the tokens of ``ids``, special ones too, joined by blanks.

    Null ids give the empty text; ids outside the vocabulary are left out.
    """

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(coder(definition).tokens)
        for column in batches:
            for start in range(0, len(column), 1000):
                rows = column.slice(start, 1000)
                flat, lengths = rows.flatten(), pc.fill_null(pc.list_value_length(rows), 0)
                known = pc.fill_null(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(tokens))), False)
                if not pc.all(known, min_count=0).as_py():
                    inside = np.cumsum(np.concatenate([[0], known.to_numpy(zero_copy_only=False)]))
                    bounds = np.concatenate([[0], np.cumsum(lengths.to_numpy())])
                    flat, lengths = flat.filter(known), np.diff(inside[bounds])
                yield pc.binary_join(list_array(tokens.take(flat), np.asarray(lengths), pa.string()), " ")

    return df.withColumn(text, decoded(F.col(ids)))
