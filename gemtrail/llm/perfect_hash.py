"""A minimal perfect hash over 64-bit keys: n keys take the slots 0 to n - 1, each its own."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gemtrail.llm.words import mix

KEYS_PER_BIN = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _place(keys: np.ndarray, seed: np.ndarray | int, slots: int) -> np.ndarray:
    return (mix(keys + np.atleast_1d(np.asarray(seed, np.uint64) + np.uint64(1)) * _STEP) % np.uint64(slots)).astype(np.int64)


@dataclass
class PerfectHash:
    """Keys fall into small bins; each bin has the first seed that puts its keys into free slots."""

    seeds: np.ndarray
    slots: int

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        n = len(keys)
        bins = max(1, -(-n // KEYS_PER_BIN))
        seeds = np.zeros(bins, np.uint32)
        taken = np.zeros(n, bool)
        owner = np.zeros(n, np.int64)
        home = (mix(keys) % np.uint64(bins)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        count = np.bincount(home, minlength=bins)
        first = np.cumsum(count) - count
        for size in range(int(count.max(initial=0)), 1, -1):
            left, seed = np.flatnonzero(count == size), 0
            own = keys[order[first[left][:, None] + np.arange(size)]]
            while len(left):  # all bins of this size try the same seed; where they collide, one goes first
                at = _place(own, seed, n)
                free = ~taken[at].any(axis=1) & (np.diff(np.sort(at, axis=1), axis=1) > 0).all(axis=1)
                tried = np.flatnonzero(free)
                owner[at[tried]] = tried[:, None]
                won = tried[(owner[at[tried]] == tried[:, None]).all(axis=1)]
                taken[at[won]] = True
                seeds[left[won]] = seed
                stay = np.ones(len(left), bool)
                stay[won] = False
                left, own, seed = left[stay], own[stay], seed + 1
        # bins of one key name their slot outright
        single = np.flatnonzero(count == 1)
        seeds[single] = np.flatnonzero(~taken).astype(np.uint32) | np.uint32(1 << 31)
        return cls(seeds, n)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that was not built in gets an arbitrary slot, or -1 without slots."""
        if not self.slots:
            return np.full(len(keys), -1)
        seed = self.seeds[(mix(keys) % np.uint64(len(self.seeds))).astype(np.int64)]
        direct = seed >> np.uint32(31) == 1
        return np.where(direct, seed & np.uint32((1 << 31) - 1), _place(keys, seed, self.slots))
