"""A cuckoo filter over 64-bit hashes with vectorized insert, lookup and delete.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter: Practically Better Than Bloom" (2014).
"""

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_LOAD_FACTOR = 0.9
_MAX_KICKS = 500
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B1


class FilterFullError(Exception):
    """Raised when the filter cannot fit all hashes and must be rebuilt with a larger capacity."""


class CuckooFilter:
    """Stores a 16-bit fingerprint per hash in one of two buckets. The false positive rate is about 1 in 10,000."""

    def __init__(self, table: bytes):
        self.slots = np.frombuffer(table, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct hashes, with a load factor of at most 0.5."""
        num_buckets = 1 << max(4, (2 * len(hashes) // _SLOTS_PER_BUCKET).bit_length())
        while True:
            try:
                return cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets)).insert(hashes)
            except FilterFullError:
                num_buckets *= 2

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(hashes)
        primary_slots = self.slots[buckets]
        alternate_slots = self.slots[self._other(buckets, fingerprints)]
        return (
            (primary_slots == fingerprints[:, None])
            | (alternate_slots == fingerprints[:, None])
        ).any(axis=1)

    def insert(self, hashes: np.ndarray) -> "CuckooFilter":
        """Insert hashes that are not already in the filter. Inserting into a full bucket evicts another fingerprint."""
        if (
            np.count_nonzero(self.slots) + len(hashes)
            > _MAX_LOAD_FACTOR * self.slots.size
        ):
            raise FilterFullError
        (fingerprints, buckets), rng = self._locate(hashes), np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                return self
            first_per_bucket = np.unique(buckets, return_index=True)[1]
            is_free = self.slots[buckets[first_per_bucket]] == 0
            eviction_slots = rng.integers(_SLOTS_PER_BUCKET, size=len(first_per_bucket))
            target_slots = buckets[first_per_bucket], np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            self.slots[target_slots], fingerprints[first_per_bucket] = (
                fingerprints[first_per_bucket],
                self.slots[target_slots],
            )
            buckets[first_per_bucket] = self._other(
                buckets[first_per_bucket], fingerprints[first_per_bucket]
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
        raise FilterFullError

    def delete(self, hashes: np.ndarray) -> "CuckooFilter":
        """Delete previously inserted hashes. Each removes one fingerprint, so colliding hashes can still be found."""
        fingerprints, buckets = self._locate(hashes)
        while len(fingerprints):
            in_bucket = (self.slots[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, fingerprints))
            first_per_bucket = np.unique(buckets, return_index=True)[1]
            matches = (
                self.slots[buckets[first_per_bucket]]
                == fingerprints[first_per_bucket, None]
            )
            if not matches.any(axis=1).all():
                raise KeyError("A hash to delete was never inserted")
            self.slots[buckets[first_per_bucket], matches.argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, first_per_bucket)
            buckets = np.delete(buckets, first_per_bucket)
        return self

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return 1 + (hashes >> 32) % 0xFFFF, hashes % len(self.slots)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (fingerprints * _HASH_MULTIPLIER >> 8 | 1) % len(self.slots)
