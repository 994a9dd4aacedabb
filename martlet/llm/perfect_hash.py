"""A minimal perfect hash over the keys of one shard.

Keys are thrown into a bit array; those that land alone keep their bit, the others are thrown into
the next, smaller array. A key's slot is the number of set bits before its own, so n keys fill the
slots 0 to n - 1 and a look-up takes a constant number of steps on average. Keys are not stored: a
fingerprint per slot tells a key of the set from any other.
"""

from __future__ import annotations

import numpy as np

from martlet.llm.common import mix64

BITS_PER_KEY = 2
MAX_LEVELS = 64


def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(hashes + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes ^ np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype("<u4")


def build(hashes: np.ndarray) -> tuple[list[int], bytes]:
    """Sizes of the levels and their packed bits, for distinct 64-bit key hashes."""
    sizes, levels, left = [], [], hashes
    while len(left):
        if len(sizes) == MAX_LEVELS:
            raise ValueError("keys repeat")
        size = max(8, BITS_PER_KEY * len(left))
        at = _place(left, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        left = left[~alone[at]]
    return sizes, np.packbits(np.concatenate(levels) if levels else np.zeros(0, bool)).tobytes()


def slots(hashes: np.ndarray, sizes: list[int], packed: bytes) -> np.ndarray:
    """Slot of each key; -1, or another key's slot, for keys that are not in the set."""
    bits = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
    rank = np.cumsum(bits) - 1
    found, base, left = np.full(len(hashes), -1, np.int64), 0, np.arange(len(hashes))
    for level, size in enumerate(sizes):
        at = base + _place(hashes[left], level, size)
        hit = bits[at]
        found[left[hit]] = rank[at[hit]]
        left, base = left[~hit], base + size
    return found
