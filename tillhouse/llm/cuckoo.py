"""A cuckoo filter over 64-bit digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from __future__ import annotations

from array import array
from collections.abc import Iterable

SLOTS_PER_BUCKET = 4
_INITIAL_BUCKETS = 64
_MAX_KICKS = 128
_EMPTY = 0


class CuckooFilter:
    """A filter that stores 16-bit fingerprints in four-slot buckets, along with the full keys.

    Each fingerprint has two candidate buckets, and either can be derived from the other.
    Fingerprints alone cannot be rehashed into a larger table, so resizing uses the stored keys.
    """

    def __init__(self, table: bytes | None = None, keys: Iterable[int] = ()):
        self.table = array("H", table or bytes(2 * SLOTS_PER_BUCKET * _INITIAL_BUCKETS))
        self.keys = set(keys)

    def may_hold(self, key: int) -> bool:
        """Test membership, with no false negatives and about 1 false positive in 8,000."""
        return self._find(key) is not None

    def add(self, key: int) -> bool:
        """Insert a key and return whether it was new."""
        if self.may_hold(key) and key in self.keys:
            return False
        self.keys.add(key)
        inserted = self._place(key)
        while not inserted:
            self.table = array("H", bytes(4 * len(self.table)))
            inserted = all(map(self._place, sorted(self.keys)))
        return True

    def discard(self, key: int) -> None:
        """Delete a key. Absent keys are ignored to avoid removing a colliding key's fingerprint."""
        if key in self.keys:
            self.keys.remove(key)
            self.table[self._find(key)] = _EMPTY

    def _find(self, key: int) -> int | None:
        fingerprint, bucket = self._address(key)
        return self._slot_with(fingerprint, bucket, self._other(bucket, fingerprint))

    def _place(self, key: int) -> bool:
        fingerprint, bucket = self._address(key)
        for kick in range(_MAX_KICKS):
            alt_bucket = self._other(bucket, fingerprint)
            if (free_slot := self._slot_with(_EMPTY, bucket, alt_bucket)) is not None:
                self.table[free_slot] = fingerprint
                return True
            bucket = alt_bucket
            victim = (
                alt_bucket * SLOTS_PER_BUCKET + (fingerprint + kick) % SLOTS_PER_BUCKET
            )
            fingerprint, self.table[victim] = self.table[victim], fingerprint
        return False

    def _slot_with(self, fingerprint: int, *buckets: int) -> int | None:
        for bucket in buckets:
            slots = self.table[
                bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET
            ]
            if fingerprint in slots:
                return bucket * SLOTS_PER_BUCKET + slots.index(fingerprint)
        return None

    def _address(self, key: int) -> tuple[int, int]:
        key_hash = key * 0x9E3779B97F4A7C15 % 2**64
        return (key_hash >> 48) or 1, (key_hash >> 20) % (
            len(self.table) // SLOTS_PER_BUCKET
        )

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 8)) % (
            len(self.table) // SLOTS_PER_BUCKET
        )
