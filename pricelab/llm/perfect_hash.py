"""A minimal perfect hash over pairs of 64-bit hashes, built and probed with whole arrays.

Level by level, each remaining key is hashed to a bit; keys that have a bit to
themselves keep it, the others go on to the next level.  A key's number is the
count of set bits before its own.  It takes about three bits a key.
"""

from __future__ import annotations

import numpy as np

from .words import mix

SPREAD = 2  # bits of a level for each remaining key


def _slots(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(a ^ mix(b + np.uint64(level + 1))) % np.uint64(size)).astype(np.int64)


def build(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed bits of all levels in a row, and each level's length in bytes, for distinct keys ``(a, b)``."""
    bits, sizes = [np.zeros(0, np.uint8)], []
    while len(a):
        size = -(-SPREAD * len(a) // 8) * 8
        slot = _slots(a, b, len(sizes), size)
        alone = np.bincount(slot, minlength=size) == 1
        bits.append(np.packbits(alone))
        sizes.append(size // 8)
        a, b = a[~alone[slot]], b[~alone[slot]]
    return np.concatenate(bits), np.array(sizes, np.int64)


class Numbering:
    """Numbers from 0 to n-1 for the n keys of a build; other keys get a number of some key, or -1."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        number = np.full(len(a), -1, np.int64)
        left, start = np.arange(len(a)), 0
        for level, size in enumerate(self.sizes.tolist()):
            if not len(left):
                break
            slot = _slots(a[left], b[left], level, size * 8)
            byte, bit = self.bits[start + slot // 8], slot % 8
            found = (byte >> (7 - bit).astype(np.uint8)) & 1 == 1
            ahead = np.bitwise_count(byte & ~(np.uint8(255) >> bit.astype(np.uint8)))
            number[left[found]] = (self.before[start + slot // 8] + ahead)[found]
            left, start = left[~found], start + size
        return number
