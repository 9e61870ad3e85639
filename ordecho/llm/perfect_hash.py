"""A minimal perfect hash over distinct 64-bit keys, looked up a whole array at a time."""

from __future__ import annotations

import numpy as np

from .textbytes import mix

KEYS_PER_BUCKET = 4
_TRIES = 256


class MinimalPerfectHash:
    """Gives each of n distinct keys its own slot in 0..n-1.

    Keys fall into small buckets.  Buckets are placed from the largest to the
    smallest: each gets the first displacement that sends all its keys to free
    slots.  A lookup is two array reads; a key that was not in the set also
    gets a slot, so the caller compares what it finds there.
    """

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self.buckets = max(1, self.size // KEYS_PER_BUCKET)
        self.displacement = np.zeros(self.buckets, np.uint64)
        bucket = self._bucket(keys)
        order = np.argsort(bucket, kind="stable")
        counts = np.bincount(bucket, minlength=self.buckets)
        starts = np.cumsum(counts) - counts
        free = np.ones(self.size, bool)
        for b in np.argsort(-counts, kind="stable"):
            if not counts[b]:
                break
            own = keys[order[starts[b]:starts[b] + counts[b]]]
            first = 0
            while True:
                tries = np.arange(first, first + _TRIES, dtype=np.uint64)
                slots = np.sort(self._slot(own[None, :], tries[:, None]), axis=1)
                fits = free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
                if fits.any():
                    at = int(fits.argmax())
                    self.displacement[b] = tries[at]
                    free[slots[at]] = False
                    break
                first += _TRIES

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) % np.uint64(self.buckets)).astype(np.int64)

    def _slot(self, keys: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        return (mix(keys + displacement * np.uint64(0xD6E8FEB86659FD93)) % np.uint64(self.size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return self._slot(keys, self.displacement[self._bucket(keys)])
