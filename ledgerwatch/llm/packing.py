"""Pack tokenised documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Every partition is tokenised and packed as a stream by its own task, so packing needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import to_documents
from ledgerwatch.llm.tasks import Columns, get_worker_cached, map_batches, pieces
from ledgerwatch.llm.tokens import CachingEncoder
from ledgerwatch.storage import Location

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SEQUENCE_BITS = 36


class Chunk(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Chunk, Chunk]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Chunk]


class SumOfSquaresPacker:
    """Online bin packer. ``levels[h]`` counts the open windows (bins) that hold ``h`` tokens."""

    def __init__(self, capacity: int, max_open: int) -> None:
        self.levels = np.zeros(capacity + 1, np.int64)
        self._capacity = capacity
        self._max_open = max_open
        self._open: dict[int, list[Window]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level where adding ``size`` tokens minimises the sum of squared counts; 0 is a new window.

        Empty and full windows are not counted. Ties go to the highest level.
        """
        source_counts = self.levels[: self._capacity - size + 1]
        target_counts = self.levels[size:]
        source_deltas = np.where(
            source_counts > 0, 1 - 2 * source_counts, np.iinfo(np.int32).max
        )
        target_deltas = 2 * target_counts + 1
        source_deltas[0] = target_deltas[-1] = 0
        return (
            len(source_counts) - 1 - int((source_deltas + target_deltas)[::-1].argmin())
        )

    def add(self, piece: Chunk) -> Iterator[Window]:
        """Add a document and yield any completed windows. It is split up front only if it exceeds the capacity."""
        while len(piece.ids) > self._capacity:
            head, piece = piece.cut(self._capacity)
            yield [head]
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece._replace(ids=piece.ids.copy()))
        yield from self._put(window, level + len(piece.ids))
        if self.levels.sum() > self._max_open:
            yield from self._close_fullest()

    def finish(self) -> Iterator[Window]:
        """Flush the open windows, yielding full windows and at most one partial window."""
        while self.levels.sum() > 1:
            yield from self._close_fullest()
        yield from (self._take(level) for level in np.flatnonzero(self.levels).tolist())

    def _take(self, level: int) -> Window:
        self.levels[level] -= 1
        return self._open[level].pop()

    def _put(self, window: Window, level: int) -> Iterator[Window]:
        if level == self._capacity:
            yield window
        else:
            self.levels[level] += 1
            self._open[level].append(window)

    def _close_fullest(self) -> Iterator[Window]:
        """Fill the fullest window from the emptiest ones, splitting at most one chunk. Other windows are unchanged."""
        window = self._take(level := int(np.flatnonzero(self.levels)[-1]))
        while level < self._capacity and self.levels.any():
            source_window = self._take(
                source_level := int(np.flatnonzero(self.levels)[0])
            )
            head, tail = source_window.pop().cut(self._capacity - level)
            window.append(head)
            level += len(head.ids)
            if len(tail.ids):
                source_window.append(tail)
            if source_window:
                yield from self._put(source_window, source_level - len(head.ids))
        yield from self._put(window, level)


def _windows_to_columns(
    windows: Iterable[Window], sequence_ids: Iterator[int]
) -> Iterator[Columns]:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    if rows:
        yield list(zip(*rows))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_id: int = 1,
    max_open: int = 4096,
) -> DataFrame:
    """Pack each document's token ids, followed by ``eos_id``, into sequences of ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its ``sequence_id`` and ``offset`` in that sequence, and the ``ids`` as little-endian 32-bit integers.
    Sequence ids are unique but not consecutive. A null or empty text consists of ``eos_id`` only, a long one
    spans several sequences, and rows are deduplicated by id.

    While more than ``max_open`` windows are open, and when a partition ends, the fullest is filled with chunks
    from the emptiest, so only the last sequence of a partition needs padding. Documents are sorted by id within
    each partition, which makes task retries deterministic.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(
        Location(spark, tokenizer_file).read_text()
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        packer = SumOfSquaresPacker(capacity, max_open)
        sequence_ids = None
        for batch in pieces(batches):
            sequence_ids = sequence_ids or count(
                batch["stream"][0].as_py() << _SEQUENCE_BITS
            )
            ids, offsets = get_worker_cached(CachingEncoder, tokenizer_bc.value).encode(
                batch["text"]
            )
            ids_with_eos = np.split(
                np.insert(ids, offsets[1:], eos_id),
                offsets[1:-1] + np.arange(1, batch.num_rows),
            )
            chunks = (
                Chunk(doc_id, len(token_ids), 0, token_ids)
                for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), ids_with_eos)
            )
            yield from _windows_to_columns(
                (window for chunk in chunks for window in packer.add(chunk)),
                sequence_ids,
            )
        yield from _windows_to_columns(packer.finish(), sequence_ids or count())

    prepared_docs = to_documents(docs).withColumns(
        {"text": F.make_valid_utf8("text"), "stream": F.spark_partition_id()}
    )
    return map_batches(
        prepared_docs.sortWithinPartitions("doc_id"), pack_partition, _CHUNK_SCHEMA
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id``, with its ``length``, chunk start ``offsets`` and ``ids``.

    The ids are padded to ``capacity``, unless the length is a power of two and can be batched without padding.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks.alias("pieces")
    )
    padded_bytes = f"int(4 * if(bit_count(length) = 1, length, {capacity}))"
    concatenated_ids = "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids))"
    padded_ids = f"rpad({concatenated_ids}, {padded_bytes}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    return sequences.selectExpr(
        "sequence_id", "length", "pieces.offset AS offsets", f"{padded_ids} AS ids"
    )
