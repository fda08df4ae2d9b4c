"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher 2014) to prefilter digest lookups."""

from dataclasses import dataclass

import numpy as np

from ledgerlens.functions.draws import mix64

DIGEST_BYTES = 32

_SLOTS_PER_BUCKET = 4
_EMPTY = 0
_MAX_EVICTIONS = 200


@dataclass
class CuckooFilter:
    """Stores each key's 16-bit fingerprint in one of two buckets. Keys are SHA-256 digests."""

    buckets: np.ndarray

    @classmethod
    def with_buckets(cls, n_buckets: int) -> "CuckooFilter":
        """Create an empty filter. ``n_buckets`` must be a power of two."""
        return cls(np.zeros((n_buckets, _SLOTS_PER_BUCKET), "<u2"))

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(data, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy())

    def places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the primary bucket index and fingerprint of each key."""
        words = np.frombuffer(b"".join(keys), "<u8").reshape(-1, DIGEST_BYTES // 8)
        bucket = words[:, 0] % len(self.buckets)
        fingerprint = words[:, 1] % 0xFFFF + 1
        return bucket.astype(np.int64), fingerprint.astype(np.uint16)

    def may_contain(self, keys: list[bytes]) -> np.ndarray:
        """Test membership, with no false negatives and about one false positive in 8,000."""
        bucket, fingerprint = self.places(keys)
        entries = np.hstack(
            [self.buckets[bucket], self.buckets[self._other(bucket, fingerprint)]]
        )
        return (entries == fingerprint[:, None]).any(axis=1)

    def insert(self, keys: list[bytes]) -> bool:
        """Insert keys. Return False on overflow, which loses fingerprints and invalidates the filter.

        Each bucket accepts one fingerprint per iteration, evicting an entry if it is full. Evicted
        and unplaced fingerprints are retried in their alternate bucket.
        """
        bucket, pending = self.places(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(pending):
                break
            targets, insert_idx = np.unique(bucket, return_index=True)
            is_empty = self.buckets[targets] == _EMPTY
            victim_slot = rng.integers(_SLOTS_PER_BUCKET, size=len(targets))
            slot = np.where(is_empty.any(axis=1), is_empty.argmax(axis=1), victim_slot)
            evicted = self.buckets[targets, slot]
            self.buckets[targets, slot], pending[insert_idx] = (
                pending[insert_idx],
                evicted,
            )
            bucket = bucket[pending != _EMPTY]
            pending = pending[pending != _EMPTY]
            bucket = self._other(bucket, pending)
        return not len(pending)

    def delete(self, keys: list[bytes]) -> None:
        """Remove one fingerprint per key. Only keys that were inserted may be deleted."""
        bucket, fingerprints = self.places(keys)
        bucket_pairs = np.column_stack([bucket, self._other(bucket, fingerprints)])
        for bucket_pair, fingerprint in zip(bucket_pairs, fingerprints):
            match_idx, slot = np.argwhere(self.buckets[bucket_pair] == fingerprint)[0]
            self.buckets[bucket_pair[match_idx], slot] = _EMPTY

    def _other(self, bucket: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        return bucket ^ (
            mix64(fingerprint.astype(np.uint64)) % len(self.buckets)
        ).astype(np.int64)


@dataclass
class DigestIndexShard:
    """An index shard holding a cuckoo filter and the live document count for each digest.

    Lookups check the stored keys only on a filter hit. The keys are used to reject false positives,
    prevent deletes from removing another key's fingerprint, and rebuild the filter on resize.
    """

    filter: CuckooFilter
    copies: dict[bytes, int]

    def holds(self, keys: list[bytes]) -> list[bool]:
        return [
            hit and key in self.copies
            for key, hit in zip(keys, self.filter.may_contain(keys))
        ]

    def insert(self, keys: list[bytes], counts: list[int]) -> set[bytes]:
        """Add ``counts`` documents per key and return the keys that have duplicates.

        Keys are inserted in batches of at most one per bucket, so equal keys never share a batch.
        """
        duplicates = {key for key, count in zip(keys, counts) if count > 1}
        pending = np.arange(len(keys))
        while len(pending):
            exists = np.array(self.holds([keys[i] for i in pending]), bool)
            for i in pending[exists]:
                duplicates.add(keys[i])
                self.copies[keys[i]] += counts[i]
            pending = pending[~exists]
            bucket, _ = self.filter.places([keys[i] for i in pending])
            batch_idx = np.unique(bucket, return_index=True)[1]
            self._add_new({keys[i]: counts[i] for i in pending[batch_idx]})
            pending = np.delete(pending, batch_idx)
        return duplicates

    def delete(self, keys: list[bytes], counts: list[int]) -> None:
        """Subtract ``counts`` from existing keys and remove keys with no documents left."""
        for key, count, exists in zip(keys, counts, self.holds(keys)):
            if exists:
                self.copies[key] -= count
        keys_to_delete = sorted({key for key in keys if self.copies.get(key, 1) <= 0})
        self.filter.delete(keys_to_delete)
        for key in keys_to_delete:
            del self.copies[key]

    def _add_new(self, new_counts: dict[bytes, int]) -> None:
        self.copies |= new_counts
        success = self.filter.insert(list(new_counts))
        while not success:
            self.filter = CuckooFilter.with_buckets(2 * len(self.filter.buckets))
            success = self.filter.insert(list(self.copies))
