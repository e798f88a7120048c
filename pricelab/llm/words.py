"""Words, shingles and hashes shared by the text operators.

A word is a maximal run of characters other than ASCII white space, with A-Z
lower-cased.  On UTF-8 bytes, Python's ``lower`` and ``split`` do exactly that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null is the empty text."""
    return (text or "").encode()


def words_of(text: str | None) -> list[bytes]:
    return utf8(text).lower().split()


class WordHashes(dict):
    """Word to 64-bit hash, computed once per distinct word of a batch."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection, so distinct stays distinct)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, in order; shorter texts give one run of all words."""
    if len(hashes) == 0:
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    return mix(out)


def list_array(values: np.ndarray | pa.Array, lengths, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values, kind))


def text_runs(column: pa.Array, size: int = 1 << 22) -> Iterator[list]:
    """Values of a text column in runs of about ``size`` bytes, so that a batch of long texts fits in memory."""
    run = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // size
    bounds = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(column)]
    for start, stop in zip(bounds, bounds[1:]):
        yield column.slice(start, stop - start).to_pylist()
