"""A sharded index of live SHA-256 digests, built on cuckoo filters (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.tasks import Columns, map_batches
from ledgerwatch.storage import materialize

_DIGEST_BYTES = 32
_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 200
_DIGESTS_PER_SHARD = 100_000
_ROWS_PER_BATCH = 200_000
_SHARD_SCHEMA = "shard int, state binary"


class CuckooFilter:
    """A counting cuckoo filter with four slots per bucket, each holding a 16-bit fingerprint, its key and a count.

    Each key has two candidate buckets. Fingerprint matches are verified against the stored key, so
    there are no false positives and a deletion never removes another key.
    """

    def __init__(self, buckets: int = 16) -> None:
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self._marks = array("H", [0]) * (buckets * _SLOTS_PER_BUCKET)
        self._copies = array("q", [0]) * (buckets * _SLOTS_PER_BUCKET)
        self._keys = [bytes(_DIGEST_BYTES)] * (buckets * _SLOTS_PER_BUCKET)
        self._chooser = Random(buckets)

    def to_bytes(self) -> bytes:
        return self._marks.tobytes() + self._copies.tobytes() + b"".join(self._keys)

    @classmethod
    def from_bytes(cls, state: bytes) -> CuckooFilter:
        num_slots = len(state) // (2 + 8 + _DIGEST_BYTES)
        loaded = cls(num_slots // _SLOTS_PER_BUCKET)
        loaded._marks, loaded._copies = array("H", state[: 2 * num_slots]), array(
            "q", state[2 * num_slots : 10 * num_slots]
        )
        loaded._keys = [
            state[start : start + _DIGEST_BYTES]
            for start in range(10 * num_slots, len(state), _DIGEST_BYTES)
        ]
        return loaded

    def _address(self, key: bytes) -> tuple[int, int]:
        """Return the key's non-zero fingerprint and its primary bucket."""
        return (
            int.from_bytes(key[:2], "big") or 1,
            int.from_bytes(key[2:8], "big") % self.buckets,
        )

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * 0x5BD1E995) % self.buckets

    def _slots(self, bucket: int, fingerprint: int) -> Iterator[int]:
        first = bucket * _SLOTS_PER_BUCKET
        second = self._other(bucket, fingerprint) * _SLOTS_PER_BUCKET
        return chain(
            range(first, first + _SLOTS_PER_BUCKET),
            range(second, second + _SLOTS_PER_BUCKET),
        )

    def _find(self, key: bytes) -> int | None:
        fingerprint, bucket = self._address(key)
        for slot in self._slots(bucket, fingerprint):
            if self._marks[slot] == fingerprint and self._keys[slot] == key:
                return slot
        return None

    def copies(self, key: bytes) -> int:
        slot = self._find(key)
        return 0 if slot is None else self._copies[slot]

    def items(self) -> list[tuple[bytes, int]]:
        return [(key, count) for key, count in zip(self._keys, self._copies) if count]

    def change(self, key: bytes, delta: int) -> None:
        """Add ``delta``, which may be negative, to the key's count. The slot is freed when no copies remain."""
        slot = self._find(key)
        if slot is None:
            if delta > 0:
                self._insert(key, delta)
        elif self._copies[slot] + delta > 0:
            self._copies[slot] += delta
        else:
            self._swap(slot, 0, bytes(_DIGEST_BYTES), 0)

    def _swap(
        self, slot: int, fingerprint: int, key: bytes, count: int
    ) -> tuple[int, bytes, int]:
        evicted = self._marks[slot], self._keys[slot], self._copies[slot]
        self._marks[slot], self._keys[slot], self._copies[slot] = (
            fingerprint,
            key,
            count,
        )
        return evicted

    def _insert(self, key: bytes, count: int) -> None:
        """Evict entries to their alternate bucket until a free slot is found. On failure, rehash at twice the size."""
        fingerprint, bucket = self._address(key)
        for _ in range(_MAX_KICKS):
            for slot in self._slots(bucket, fingerprint):
                if not self._marks[slot]:
                    self._swap(slot, fingerprint, key, count)
                    return
            fingerprint, key, count = self._swap(
                bucket * _SLOTS_PER_BUCKET + self._chooser.randrange(_SLOTS_PER_BUCKET),
                fingerprint,
                key,
                count,
            )
            bucket = self._other(bucket, fingerprint)
        entries = [*self.items(), (key, count)]
        self._clear(2 * self.buckets)
        for entry in entries:
            self._insert(*entry)


def _count_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Pre-aggregate digest counts within each task, so a heavily duplicated text does not skew its shard."""
    digests = (digest for batch in batches for digest in batch["digest"].to_pylist())
    while counts := Counter(islice(digests, _ROWS_PER_BATCH)):
        if any(len(digest) != _DIGEST_BYTES for digest in counts):
            raise ValueError(f"A digest must have {_DIGEST_BYTES} bytes.")
        yield list(counts), list(counts.values())


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, CuckooFilter, Iterator[tuple[bytes, int]]]]:
    """Yield each shard's id, filter and incoming digest counts. A shard's state row, if any, must come first."""

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(
                *(
                    batch[name].to_pylist()
                    for name in ("shard", "state", "digest", "copies")
                )
            )

    for shard, group in groupby(iter_rows(), itemgetter(0)):
        first_row = next(group)
        if first_row[1] is None:
            yield shard, CuckooFilter(), (row[2:] for row in chain([first_row], group))
        else:
            yield shard, CuckooFilter.from_bytes(first_row[1]), (
                row[2:] for row in group
            )


@dataclass(frozen=True)
class DigestIndex:
    """A digest index stored in ``table`` as one filter per shard. Write that table to persist the index across runs.

    Methods take DataFrames with a binary ``digest`` column and skip nulls. The index is immutable: updates
    return a new index, so a retried task cannot apply them twice.
    """

    table: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_digests: int) -> DigestIndex:
        """Create an empty index with enough shards for ``expected_digests``. Filters grow if more are inserted."""
        table = spark.range(0).selectExpr("int(id) AS shard", "binary(NULL) AS state")
        return cls(table, max(math.ceil(expected_digests / _DIGESTS_PER_SHARD), 1))

    def _routed(self, digests: DataFrame) -> DataFrame:
        digest_counts = map_batches(
            digests.select("digest").dropna(),
            _count_digests,
            "digest binary, copies long",
        )
        sharded_counts = digest_counts.withColumn(
            "shard", F.expr(f"int(pmod(xxhash64(digest), {self.shards}))")
        )
        combined = self.table.unionByName(sharded_counts, allowMissingColumns=True)
        return combined.repartition(self.shards, "shard").sortWithinPartitions(
            "shard", "digest"
        )

    def _changed(self, digests: DataFrame, sign: int) -> DigestIndex:
        def update_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard, cuckoo, digest_counts in _iter_shards(batches):
                for digest, count in digest_counts:
                    cuckoo.change(digest, sign * count)
                yield [shard], [cuckoo.to_bytes()]

        return DigestIndex(
            materialize(
                map_batches(self._routed(digests), update_shards, _SHARD_SCHEMA),
                "digests",
            ),
            self.shards,
        )

    def insert(self, digests: DataFrame) -> DigestIndex:
        """Increment the digest's count once per input row."""
        return self._changed(digests, 1)

    def delete(self, digests: DataFrame) -> DigestIndex:
        """Decrement the digest's count once per input row. Digests not in the index are ignored."""
        return self._changed(digests, -1)

    def lookup(self, digests: DataFrame) -> DataFrame:
        """Return the distinct input digests that are in the index, with their number of ``copies``."""

        def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for _, cuckoo, digest_counts in _iter_shards(batches):
                matches = {
                    digest: count
                    for digest, _ in digest_counts
                    if (count := cuckoo.copies(digest))
                }
                yield list(matches), list(matches.values())

        return map_batches(
            self._routed(digests), probe_shards, "digest binary, copies long"
        )

    def live(self, min_copies: int = 1) -> DataFrame:
        """Return every indexed ``digest`` with at least ``min_copies`` ``copies``."""

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for state in (
                state.as_py() for batch in batches for state in batch["state"]
            ):
                matches = {
                    key: count
                    for key, count in CuckooFilter.from_bytes(state).items()
                    if count >= min_copies
                }
                yield list(matches), list(matches.values())

        return map_batches(self.table, scan_shards, "digest binary, copies long")
