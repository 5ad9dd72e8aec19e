"""A minimal perfect hash over 64-bit keys, built with numpy.

Level by level, the keys that land alone in a bit table are settled there and
the others move on to the next, smaller table. A key's number is the count of
set bits before its own, so ``n`` keys get the numbers ``0 .. n-1``.
"""

from __future__ import annotations

import numpy as np

#: Table size by the number of keys still to place.
SPREAD = 1.6


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit mixing step (the SplitMix64 finaliser), different for each seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits per key that reveal a key the index does not hold."""
    return (mix(keys, 1_000_003) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """``sizes``: bits of each level; ``bits``: the levels' bits, one after another."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(bits)]).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        left, sizes, levels = keys.astype(np.uint64), [], []
        while len(left):
            size = max(2, int(SPREAD * len(left)))
            at = (mix(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            count = np.bincount(at, minlength=size)
            sizes.append(size)
            levels.append(count == 1)
            left = left[count[at] != 1]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, bool))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 where no level has a bit for it."""
        keys = keys.astype(np.uint64)
        found, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = self.starts[level] + (mix(keys[open_], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[at]
            found[open_[hit]] = self.before[at[hit]]
            open_ = open_[~hit]
            if not len(open_):
                break
        return found
