"""A cuckoo filter over digests (Fan, Andersen, Kaminsky and Mitzenmacher, CoNEXT 2014)."""

from __future__ import annotations

from array import array
from collections.abc import Collection

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500


class CuckooFilter:
    """A filter of 16-bit fingerprints with four slots per bucket and two buckets per digest.

    Lookups have no false negatives and a false positive rate of about 1 in 8,000.
    """

    def __init__(self, data: bytes = bytes(2 * _SLOTS_PER_BUCKET * 16)):
        self._slots = array("H", data)
        self._mask = len(self._slots) // _SLOTS_PER_BUCKET - 1

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, bucket = self._locate(digest)
        return (
            self._slot_of(fingerprint, bucket, self._other(bucket, fingerprint))
            is not None
        )

    def add(self, digest: bytes) -> bool:
        """Insert a digest, returning False on overflow.

        An overflow drops a fingerprint, so the filter must then be rebuilt with ``regrown``.
        """
        fingerprint, bucket = self._locate(digest)
        for kick in range(_MAX_KICKS):
            free_slot = self._slot_of(0, bucket, self._other(bucket, fingerprint))
            if free_slot is not None:
                self._slots[free_slot] = fingerprint
                return True
            victim_slot = (
                bucket * _SLOTS_PER_BUCKET + (fingerprint + kick) % _SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[victim_slot] = (
                self._slots[victim_slot],
                fingerprint,
            )
            bucket = self._other(bucket, fingerprint)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a previously added digest.

        Removing a digest that was never added could evict another with the same fingerprint.
        """
        fingerprint, bucket = self._locate(digest)
        self._slots[
            self._slot_of(fingerprint, bucket, self._other(bucket, fingerprint))
        ] = 0

    def regrown(self, digests: Collection[bytes]) -> CuckooFilter:
        """Build a larger filter from ``digests``, since fingerprints alone cannot be rehashed."""
        resized = CuckooFilter(bytes(4 * len(self._slots)))
        return resized if all(map(resized.add, digests)) else resized.regrown(digests)

    def _locate(self, digest: bytes) -> tuple[int, int]:
        return (
            int.from_bytes(digest[:2]) or 1,
            int.from_bytes(digest[2:10]) & self._mask,
        )

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 8)) & self._mask

    def _slot_of(self, value: int, *buckets: int) -> int | None:
        for bucket in buckets:
            slots = self._slots[
                bucket * _SLOTS_PER_BUCKET : (bucket + 1) * _SLOTS_PER_BUCKET
            ]
            if value in slots:
                return bucket * _SLOTS_PER_BUCKET + slots.index(value)
        return None
