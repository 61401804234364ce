"""Checksum-based change detection for a feed's late, modified and deleted batches.

A batch's checksum is additive over its rows, and therefore over its files. A manifest stores per-file statistics, so
each file is scanned only once, whatever the feed's layout, and compaction or repartitioning leaves checksums unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.sets import union_all
from ledgerwatch.periods import ALL_DAYS, DateRange
from ledgerwatch.sources.schemas import EVENT_DATE_COLUMNS
from ledgerwatch.storage import Location

UNDATED = date.max
"""The sentinel batch date for rows without one, such as the allow lists."""

FILES_PER_PASS = 20_000

_BATCH_KEYS = ["table_date", "section"]
_SUM_COLUMNS = ("row_count", "high_sum", "low_sum")
_MANIFEST_SCHEMA = f"file long, table_date date, section string, {' long, '.join(_SUM_COLUMNS)} long, event_dates array<date>"

# A rewritten file gets a new ID. Spark evaluates filters on this expression without opening any files.
_FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


@dataclass(frozen=True)
class Batch:
    """One version of a batch date's rows, described by an order-independent checksum and their event dates.

    Each lookup list is a ``section`` with its own batches. Other feeds have a single, blank section.
    """

    day: date
    section: str
    checksum: str
    event_dates: frozenset[date]

    def has_events_in(self, days: DateRange) -> bool:
        return any(day in days for day in self.event_dates)


Batches = frozenset[Batch]
"""A snapshot of a feed. The symmetric difference of two snapshots holds the old and new versions of changed batches."""


class FileSet(NamedTuple):
    """The files or folders that hold a feed's rows, and a function that reads them."""

    paths: Sequence[str]
    read: Callable[[], DataFrame]


def compute_file_stats(df: DataFrame, feed: str, file: str = "0L") -> DataFrame:
    """Compute row counts, hash sums and event dates per ``file`` and batch. Padding is trimmed before hashing."""
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"}
    hash_inputs = [
        f"{f'trim({name})' if name in string_columns else name}, isnull({name})"
        for name in sorted(df.columns)
    ]
    event_date_column = EVENT_DATE_COLUMNS.get(feed, "table_date")
    hashed_df = df.select(
        F.expr(f"{file} AS file"),
        F.expr(f"coalesce(table_date, DATE'{UNDATED}') AS table_date"),
        F.expr(
            "coalesce(trim(list_name), '')" if "list_name" in df.columns else "''"
        ).alias("section"),
        F.when(ALL_DAYS.holds(event_date_column), F.col(event_date_column)).alias(
            "event"
        ),
        F.expr(f"xxhash64({', '.join(hash_inputs)}) AS hash"),
    )
    by_event_df = aggregate_by_key(
        hashed_df,
        ["file", *_BATCH_KEYS, "event"],
        row_count="count(*)",
        high_sum="sum(shiftright(hash, 32))",
        low_sum="sum(shiftright(shiftleft(hash, 32), 32))",
    )
    sums = {name: f"sum({name})" for name in _SUM_COLUMNS}
    # Repartition by file so that its manifest rows are written together and a crash cannot leave a partial entry.
    return aggregate_by_key(
        by_event_df.repartition("file"),
        ["file", *_BATCH_KEYS],
        **sums,
        event_dates="collect_list(event)",
    )


def aggregate_batch_stats(file_stats_df: DataFrame) -> DataFrame:
    """Return one row per batch with its ``file_count``, ``row_count``, ``checksum`` and ``event_dates``."""
    exploded_df = file_stats_df.selectExpr(
        "*", "posexplode_outer(event_dates) AS (place, event)"
    )
    is_first_event = "coalesce(place, 0) = 0"
    row_count, *hash_sums = (
        f"sum(IF({is_first_event}, {name}, 0))" for name in _SUM_COLUMNS
    )
    return aggregate_by_key(
        exploded_df.filter("row_count > 0"),
        _BATCH_KEYS,
        file_count=f"count_if({is_first_event})",
        row_count=row_count,
        checksum=f"concat_ws('/', {row_count}, {', '.join(hash_sums)})",
        event_dates="collect_set(event)",
    )


def collect_batches(file_stats_df: DataFrame) -> Batches:
    """Aggregate file statistics into batches and collect them to the driver. The number of dates bounds the result."""
    rows = (
        aggregate_batch_stats(file_stats_df)
        .select(*_BATCH_KEYS, "checksum", "event_dates")
        .collect()
    )
    return frozenset(
        Batch(*batch_fields, frozenset(event_dates))
        for *batch_fields, event_dates in rows
    )


@dataclass(frozen=True)
class Manifest:
    """An append-only Parquet table with the statistics of every file that a feed has ever contained."""

    folder: Location
    feed: str

    def shares(self, file_sets: Sequence[FileSet]) -> DataFrame:
        """Return the statistics of the current files, scanning and recording only those missing from the manifest."""
        reader = self.folder.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing_dfs = [
            reader.load(list(file_set.paths)).selectExpr(f"{_FILE_ID_EXPR} AS file")
            for file_set in file_sets
        ]
        for file_set, listing_df in zip(file_sets, listing_dfs):
            for predicate in self._new_files(listing_df):
                stats_df = compute_file_stats(
                    file_set.read().filter(f"{_FILE_ID_EXPR} {predicate}"),
                    self.feed,
                    _FILE_ID_EXPR,
                )
                # Record empty files too, or they would be treated as new on every run.
                entries_df = (
                    listing_df.filter(f"file {predicate}")
                    .hint("shuffle_hash")
                    .join(stats_df, "file", "left")
                )
                entries_df.write.mode("append").parquet(self.folder.path)
        return self._entries().join(union_all(listing_dfs), "file", "left_semi")

    def _entries(self) -> DataFrame:
        return self.folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(self.folder.path)

    def _new_files(self, listing_df: DataFrame) -> Iterator[str]:
        """Yield SQL predicates that select new file IDs: all on the first run, then ``FILES_PER_PASS`` at a time."""
        if not self.folder.visible_names():
            yield "IS NOT NULL"
            return
        new_files = listing_df.join(
            self._entries(), "file", "left_anti"
        ).toLocalIterator()
        while chunk := list(islice(new_files, FILES_PER_PASS)):
            yield f"IN ({', '.join(f'{file_id}L' for (file_id,) in chunk)})"


@dataclass(frozen=True)
class BatchCheckpoint:
    """A small JSON file that records the feed snapshot a job has processed."""

    file: Location

    def read(self) -> Batches:
        entries = json.loads(self.file.read_text()) if self.file.exists() else []
        return frozenset(
            Batch(
                date.fromisoformat(day),
                section,
                checksum,
                frozenset(map(date.fromisoformat, event_dates)),
            )
            for day, section, checksum, event_dates in entries
        )

    def write(self, batches: Batches) -> None:
        entries = sorted(
            (batch.day, batch.section, batch.checksum, sorted(batch.event_dates))
            for batch in batches
        )
        self.file.replace_text(json.dumps(entries, default=str))
