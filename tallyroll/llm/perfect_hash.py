"""A minimal perfect hash of byte strings with vectorized lookups.

Keys are hashed into small buckets. For each bucket, largest first, a displacement is found that maps
its keys to free slots (Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress", 2009).
There are exactly as many slots as keys.
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyroll.llm.batches import (
    GOLDEN_RATIO_64,
    flatten,
    hash_spans,
    lengths_to_offsets,
    mix64,
)

_KEYS_PER_BUCKET = 2
_TRIES_AT_ONCE = 64


class PerfectHash:
    """Maps each key to its index in ``keys``. The keys must be distinct."""

    def __init__(self, keys: pa.Array):
        hashes = _hash(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._keys = keys.cast(pa.large_binary())
        self._displacements = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.int64)
        self._key_in_slot = np.full(len(keys), -1)

        buckets = self._bucket(hashes)
        by_bucket = np.argsort(buckets)
        sizes = np.bincount(buckets)
        offsets = lengths_to_offsets(sizes)
        for bucket in np.argsort(-sizes)[: np.count_nonzero(sizes > 1)]:
            key_indices = by_bucket[offsets[bucket] : offsets[bucket + 1]]
            self._displacements[bucket], slots = self._find_room(hashes[key_indices])
            self._key_in_slot[slots] = key_indices
        # Single-key buckets need no search: store a free slot directly, encoded as a negative number.
        singleton_buckets = np.flatnonzero(sizes == 1)
        free_slots = np.flatnonzero(self._key_in_slot < 0)
        self._displacements[singleton_buckets] = ~free_slots
        self._key_in_slot[free_slots] = by_bucket[offsets[singleton_buckets]]

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return a unique slot for each known key and an arbitrary slot for any other string."""
        hashes = _hash(strings)
        displacements = self._displacements[self._bucket(hashes)]
        return np.where(
            displacements < 0, ~displacements, self._displace(hashes, displacements)
        )

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index in the keys, or -1 if absent. Matches are verified by comparing bytes."""
        candidates = self._key_in_slot[self.slots(strings)]
        is_key = pc.equal(self._keys.take(candidates), strings.cast(pa.large_binary()))
        return np.where(is_key.to_numpy(False), candidates, -1)

    def _find_room(self, hashes: np.ndarray) -> tuple[int, np.ndarray]:
        for start in count(0, _TRIES_AT_ONCE):
            slots = self._displace(
                hashes, np.arange(start, start + _TRIES_AT_ONCE)[:, None]
            )
            for attempt in np.flatnonzero((self._key_in_slot[slots] < 0).all(axis=1)):
                if len(set(slots[attempt].tolist())) == len(hashes):
                    return start + attempt, slots[attempt]

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._displacements)).astype(np.int64)

    def _displace(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        return (
            mix64(hashes + displacements.astype(np.uint64) * GOLDEN_RATIO_64)
            % len(self._keys)
        ).astype(np.int64)


def _hash(strings: pa.Array) -> np.ndarray:
    data, offsets = flatten(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])
