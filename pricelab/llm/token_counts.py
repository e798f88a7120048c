"""Token counts of documents that are edited, without encoding them anew.

A document is kept as blocks of pre-tokens, the pieces that no token reaches
across.  Over the blocks stands a segment tree: each node holds the characters
and tokens of the blocks below it.  An edit replaces a span of characters.  The
tree leads to the blocks it touches; these are split anew, with the block before
if the edit could change its last piece, up to the next old block whose start is
still a boundary.  Then only the sums above changed blocks are added up again.

Counts equal those of encoding the edited text as a whole.

* null texts count as empty, null edits as none;
* edits apply in order, each to the text that the one before left;
* positions count characters from 0; a span beyond the end is cut to the text;
* a null replacement deletes, a null or negative start or length is 0.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import text_runs

#: The split rule of the byte-level tokenizer: pieces cover the whole text.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BLOCK_PIECES = 64
#: How far behind its end a piece can look: past a last blank, or for the rest of 're.
LOOK_AHEAD = 2
KNOWN_PIECES = 300_000
TREE = "struct<blocks: array<string>, chars: array<long>, tokens: array<long>>"


class PieceCounts(dict):
    """Number of tokens of each piece, encoded once."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines())
        self.encoding = tiktoken.Encoding("ranks", pat_str=PIECES.pattern, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})

    def __missing__(self, piece: str) -> int:
        if len(self) > KNOWN_PIECES:
            self.clear()
        n = self[piece] = len(self.encoding.encode_ordinary(piece))
        return n


@lru_cache(maxsize=1)
def piece_counts(ranks: bytes) -> PieceCounts:
    return PieceCounts(ranks)


class Tree:
    """Blocks of a text under a heap of sums: node k has the children 2k and 2k+1, node 1 is the root."""

    def __init__(self, counts: PieceCounts, blocks: list[str], chars: list[int], tokens: list[int]):
        self.counts, self.blocks, self.chars, self.tokens = counts, blocks, chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def of(cls, counts: PieceCounts, text: str) -> Tree:
        pieces = PIECES.findall(text)
        groups = [pieces[k : k + BLOCK_PIECES] for k in range(0, len(pieces), BLOCK_PIECES)] or [[]]
        leaves = 1 << (len(groups) - 1).bit_length()
        blocks = ["".join(g) for g in groups]
        free = [0] * (leaves - len(groups))
        tree = cls(counts, blocks, [0] * leaves + [*map(len, blocks), *free], [0] * leaves + [*(sum(map(counts.__getitem__, g)) for g in groups), *free])
        for node in range(leaves - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def find(self, position: int) -> tuple[int, int]:
        """The block that holds a character, and the position of its first one; the last block for the end."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.leaves, start

    def replace(self, start: int, length: int, text: str) -> None:
        start = min(start, self.chars[1])
        stop = min(start + length, self.chars[1])
        # A piece that ends right before the edit may have looked at what the edit changes.
        first, begin = self.find(max(0, start - LOOK_AHEAD))
        last, after = self.find(stop)
        last = max(first, last) + 1
        old = "".join(self.blocks[first:last])
        new = old[: start - begin] + text + old[stop - begin :]
        edited = start - begin + len(text)
        while True:
            # Read on until an old block starts where a piece ends, with all that the piece can see at hand.
            following = next((k for k in range(last, len(self.blocks)) if self.blocks[k]), None)
            if following is None:
                pieces = PIECES.findall(new)
                break
            seen = new + "".join(self.blocks[following : following + LOOK_AHEAD + 1])
            ends = list(accumulate(map(len, pieces := PIECES.findall(seen))))
            if len(seen) >= len(new) + LOOK_AHEAD and len(new) in ends and len(new) >= edited:
                pieces = pieces[: ends.index(len(new)) + 1]
                break
            new, last = new + self.blocks[following], following + 1
        self._set(first, last, pieces)

    def _set(self, first: int, last: int, pieces: list[str]) -> None:
        """Share out the pieces among the blocks from ``first`` to before ``last``."""
        share = -(-len(pieces) // (last - first)) or 1
        for k in range(first, last):
            own = pieces[(k - first) * share : (k - first + 1) * share]
            self.blocks[k] = "".join(own)
            self.chars[self.leaves + k], self.tokens[self.leaves + k] = len(self.blocks[k]), sum(map(self.counts.__getitem__, own))
        nodes = range(self.leaves + first, self.leaves + last)
        while nodes[0] > 1:
            nodes = range(nodes[0] // 2, nodes[-1] // 2 + 1)
            for node in nodes:
                self._add_up(node)


def _column(trees: list[Tree]) -> pa.Array:
    parts = [pa.array([getattr(t, name) for t in trees], kind) for name, kind in (("blocks", pa.list_(pa.string())), ("chars", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64())))]
    return pa.StructArray.from_arrays(parts, ["blocks", "chars", "tokens"])


def with_tree(df: DataFrame, ranks: bytes, text: str = "text", tree: str = "tree") -> DataFrame:
    """Add the tree of each text; ``ranks`` is the content of the tokenizer's rank file."""

    @F.arrow_udf(TREE)
    def built(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            for texts in text_runs(column):
                yield _column([Tree.of(piece_counts(ranks), t or "") for t in texts])

    return df.withColumn(tree, built(F.col(text)))


def with_edits(df: DataFrame, ranks: bytes, edits: str = "edits", tree: str = "tree") -> DataFrame:
    """Apply ``edits``, an array of ``start, length, replacement``, to the trees."""

    @F.arrow_udf(TREE)
    def changed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for trees, lists in batches:
            for start in range(0, len(trees), 500):
                out = []
                for state, wanted in zip(trees.slice(start, 500).to_pylist(), lists.slice(start, 500).to_pylist()):
                    edited = Tree(piece_counts(ranks), **state)
                    for edit in wanted or ():
                        if edit is not None:
                            edited.replace(max(0, edit["start"] or 0), max(0, edit["length"] or 0), edit["replacement"] or "")
                    out.append(edited)
                yield _column(out)

    return df.withColumn(tree, changed(tree, edits))


def token_count(tree: str = "tree") -> Column:
    """The number of tokens of the whole text: the sum at the tree's root, or of its only block."""
    return F.element_at(F.col(f"{tree}.tokens"), 2)


def text_of(tree: str = "tree") -> Column:
    return F.array_join(F.col(f"{tree}.blocks"), "")
