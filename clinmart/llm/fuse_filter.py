"""Binary fuse filters over sets of 64-bit keys, in numpy.

A filter holds one byte in each slot. A key has a slot in each of three neighbouring
segments, and it may be in the set if the three bytes combine to its fingerprint. Keys of
the set always pass; 1 in 256 others do. A filter takes about 9 bits a key, and can't be
changed once built.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from clinmart.llm.words import mix


@dataclass
class FuseFilter:
    seed: int
    #: Slots in a segment, a power of two.
    width: int
    prints: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """For each key, whether it may be in the set."""
        slots, prints = _places(keys, self.seed, self.width, len(self.prints) // self.width - 2)
        return (self.prints[slots[0]] ^ self.prints[slots[1]] ^ self.prints[slots[2]]) == prints


def _places(keys: np.ndarray, seed: int, width: int, starts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's three slots and its fingerprint."""
    first = mix(keys ^ np.uint64(seed))
    second = mix(first + np.uint64(seed | 1))
    segment = ((first >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
    inside = np.uint64(width - 1)
    offsets = (second & inside, (second >> np.uint64(20)) & inside, (second >> np.uint64(40)) & inside)
    slots = np.stack([(segment + np.uint64(i)) * np.uint64(width) + o for i, o in enumerate(offsets)]).astype(np.int64)
    return slots, (first & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> FuseFilter:
    """A filter that passes all ``keys``; repeated ones count once."""
    keys = np.unique(keys.astype(np.uint64, copy=False))
    n = max(len(keys), 2)
    # Segment width and spare room under which three-slot filters can nearly always be filled.
    width = 1 << min(18, int(math.log(n) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(10**6) / math.log(n))
    starts = max(1, math.ceil(room / width) - 2)
    seed = 1
    while True:
        slots, prints = _places(keys, seed, width, starts)
        order = _peel(slots, (starts + 2) * width)
        if order is not None:
            break
        seed += 1
    table = np.zeros((starts + 2) * width, np.uint8)
    # Last peeled first: then no later byte changes a key that is already right.
    for which, own in reversed(order):
        a, b, c = slots[:, which]
        table[own] = prints[which] ^ table[a] ^ table[b] ^ table[c]
    return FuseFilter(seed, width, table)


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of keys, each with a slot that no key left at that time shares; None if some keys can't be freed."""
    users = np.bincount(slots.ravel(), minlength=size)
    number = np.arange(slots.shape[1])
    sums = np.zeros(size, np.int64)
    for row in slots:
        np.add.at(sums, row, number)
    rounds, left = [], slots.shape[1]
    free = np.flatnonzero(users == 1)
    while len(free):
        # A slot with one user holds that key's number as its sum.
        which, at = np.unique(sums[free], return_index=True)
        rounds.append((which, free[at]))
        left -= len(which)
        touched = slots[:, which].ravel()
        np.subtract.at(users, touched, 1)
        np.subtract.at(sums, touched, np.tile(which, 3))
        free = np.unique(touched[users[touched] == 1])
    return None if left else rounds
