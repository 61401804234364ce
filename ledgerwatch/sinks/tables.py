"""Date-partitioned, file-based tables with idempotent batch writes."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.functions.crypto import (
    require_common_key,
    get_encrypted_columns,
    get_identifier_columns,
    get_schema_key_id,
    mark_encrypted,
)
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.filters import filter_by_dates
from ledgerwatch.operators.joins import anti_join
from ledgerwatch.operators.merges import insert_if_absent, upsert_by_key
from ledgerwatch.operators.sets import union_all
from ledgerwatch.periods import ALL_DAYS, NO_DAYS, DateSet, Days, month_start
from ledgerwatch.session import run_concurrently
from ledgerwatch.sinks.progress import ProgressLog
from ledgerwatch.storage import ZSTD_OPTIONS, Location

Transform = Callable[[DataFrame], DataFrame]

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
"""Standard CSV options that round-trip quotes, line breaks and leading or trailing whitespace."""

METADATA_FILE = "_table.json"
_RETENTION_MARKER_PREFIX = "_kept_from_"
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MIN_ROWS_PER_FILE = 50_000
_MAX_SORT_ROWS_PER_TASK = 1_500_000


def can_write_without_shuffle(df: DataFrame, days: Days) -> bool:
    """Return whether ``days`` is scanned by enough tasks, each with few enough dates and rows, to write directly."""
    task_dates = filter_by_dates(df, days).selectExpr(
        "spark_partition_id() AS task", "table_date"
    )
    task_stats = aggregate_by_key(
        task_dates, ["task"], size="count(*)", dates="collect_set(table_date)"
    )
    count_exprs = (
        "count(*)",
        "sum(size(dates))",
        "size(array_distinct(flatten(collect_list(dates))))",
    )
    num_tasks, num_files, num_dates, total_rows, max_task_rows = task_stats.selectExpr(
        *count_exprs, "sum(size)", "max(size)"
    ).first()
    if (
        2 * num_tasks < df.sparkSession.sparkContext.defaultParallelism
        or max_task_rows > _MAX_SORT_ROWS_PER_TASK
    ):
        return False
    return num_files <= max(
        2 * (num_tasks + num_dates), total_rows // _MIN_ROWS_PER_FILE
    )


class Table:
    """A folder of Parquet files partitioned by a date column and, optionally, by further string columns.

    Data is always overwritten a whole partition at a time through Spark's writer, which stages the new files
    first, so a failed write leaves existing data intact. ``progress`` tracks completed dates, ``exported`` tracks
    dates whose current rows have been exported, and ``outdated`` tracks dates that may hold stale rows after an
    input correction. Incoming rows must use the same encryption key as the table.

    ``batch_by`` names columns that subdivide partitions but whose cardinality is too high for a folder per value.
    Their batches share a partition's files, in sorted order, and can still be replaced individually.
    """

    file_format = "parquet"
    options: dict[str, str] = ZSTD_OPTIONS
    buckets: int | None = None

    def __init__(
        self,
        location: Location,
        partition_by: Sequence[str] = ("table_date",),
        batch_by: Sequence[str] = (),
    ):
        self.spark = location.spark
        self.location = location
        self.partition_by = tuple(partition_by)
        self.batch_by = tuple(batch_by)
        self.date_column = self.partition_by[0]
        self.progress = ProgressLog(location / "_progress")
        self.exported = ProgressLog(location / "_exported")
        self.outdated = ProgressLog(location / "_outdated")
        self._description = location / METADATA_FILE

    def exists(self) -> bool:
        return self._description.exists()

    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self._description.read_text())["schema"])

    def key(self) -> str | None:
        """Return the ID of the key that encrypts the identifiers, or None if they are plaintext."""
        return get_schema_key_id(self.schema())

    def relabel(self, key_id: str) -> None:
        """Update the key ID in the encrypted columns' metadata. Intended only for key rotation."""
        empty_df = self.read(NO_DAYS)
        self._describe(
            mark_encrypted(
                empty_df, get_encrypted_columns(empty_df), key_id
            ).schema.toNullable()
        )

    def dates(self, days: Days = ALL_DAYS) -> list[date]:
        """Return the unexpired dates that have a partition, including truncated ones."""
        names = self.location.names()
        cutoff = max(
            _parse_prefixed_dates(_RETENTION_MARKER_PREFIX, names), default=date.min
        )
        return [
            day
            for day in _parse_prefixed_dates(f"{self.date_column}=", names)
            if day in days and day >= cutoff
        ]

    def folder(self, day: date) -> Location:
        return self.location / f"{self.date_column}={day}"

    def has_rows(self, day: date) -> bool:
        return any(
            folder.visible_names()
            for folder in self._innermost({(day,): self.folder(day)}).values()
        )

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        """Read the given dates without listing the files of other partitions."""
        return self._read_folders([self.folder(day).path for day in self.dates(days)])

    def parts(self, days: Days = ALL_DAYS) -> list[DataFrame]:
        """Return the same rows as ``read``, split into DataFrames that are best processed separately."""
        return [self.read(days)]

    def _read_folders(self, paths: list[str]) -> DataFrame:
        schema = self.schema()
        if not paths:
            return self.spark.range(0).select(
                *(
                    F.lit(None)
                    .cast(field.dataType)
                    .alias(field.name, metadata=field.metadata)
                    for field in schema
                )
            )
        reader = self.spark.read.format(self.file_format).options(
            basePath=self.location.path, **self.options
        )
        return (
            reader.schema(schema)
            .load(paths)
            .selectExpr(*(f"`{name}`" for name in schema.names))
        )

    def write_batch(
        self,
        df: DataFrame,
        days: Days,
        transform: Transform | None = None,
        *,
        by_date: bool = False,
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df``, truncating dates that no longer have rows.

        Rows for other dates are ignored. ``transform`` is an expensive row-level step, such as encryption, and
        runs after rebalancing. Set ``by_date`` to skip the shuffle when ``df`` is already partitioned by date.
        """
        self._replace(
            self._arranged(df, days, transform, by_date),
            list(self._partitions(days).values()),
        )

    def write_partitions(
        self,
        df: DataFrame,
        stale_df: DataFrame | None = None,
        transform: Transform | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate those present only in ``stale_df``.

        Partitions with their own folders need no shuffle. Stale partitions are handled individually, so pass only
        those that had rows and may now be empty. ``transform`` is applied to ``df`` in the write tasks.
        """
        if self.batch_by:
            self._replace_batches(df, stale_df, transform)
        else:
            self._replace(
                transform(df) if transform else df,
                [] if stale_df is None else self._folders_of(stale_df),
            )

    def upsert(
        self,
        df: DataFrame,
        days: Days,
        keys: Sequence[str],
        transform: Transform | None = None,
        *,
        by_date: bool = False,
    ) -> None:
        """Upsert ``df`` by ``keys`` within ``days``, keeping existing rows that have no match."""
        self._merge(
            upsert_by_key, self._arranged(df, days, transform, by_date), days, keys
        )

    def insert_absent(
        self,
        df: DataFrame,
        days: Days,
        keys: Sequence[str],
        transform: Transform | None = None,
    ) -> None:
        """Insert only the rows whose keys do not already exist within ``days``."""
        self._merge(
            insert_if_absent,
            self._arranged(df, days, transform, by_date=False),
            days,
            keys,
        )

    def apply_retention(self, run_date: date, years: int = 2) -> list[Location]:
        """Expire all dates up to and including the month ``years`` years before ``run_date``.

        Expired dates are excluded from all later reads. Their folders are returned for the table's owner to purge,
        because deleting them automatically could destroy years of data if the date were mistyped.
        """
        cutoff = month_start(run_date, 1 - 12 * years)
        (self.location / f"{_RETENTION_MARKER_PREFIX}{cutoff}").write_text("")
        partition_dates = _parse_prefixed_dates(
            f"{self.date_column}=", self.location.names()
        )
        return [
            self.folder(day)
            for day in partition_dates
            if day < cutoff and self.folder(day).visible_names()
        ]

    def _partitions(self, days: Days) -> dict[tuple, Location]:
        """Return the leaf partition folders for ``days``, keyed by partition values."""
        return self._innermost({(day,): self.folder(day) for day in self.dates(days)})

    def _folders_of(self, df: DataFrame) -> list[Location]:
        """Return the existing partition folders that match the partition values in ``df``."""
        keys = (
            [tuple(key) for key in df.select(*self.partition_by).distinct().collect()]
            if self.dates()
            else []
        )
        partitions = self._partitions(DateSet(key[0] for key in keys))
        return [partitions[key] for key in keys if key in partitions]

    def _innermost(self, partitions: dict[tuple, Location]) -> dict[tuple, Location]:
        for _ in self.partition_by[1:]:
            partitions = {
                (*key, _parse_partition_value(name)): folder / name
                for key, folder in partitions.items()
                for name in folder.visible_names()
            }
        return partitions

    def _merge(
        self,
        merge_fn: Callable[..., DataFrame],
        df: DataFrame,
        days: Days,
        keys: Sequence[str],
    ) -> None:
        if existing_folders := list(self._partitions(days).values()):
            self._declare(df.schema.toNullable())
            df = merge_fn(self.read(days), df, keys)
        self._replace(df, existing_folders)

    def _arranged(
        self, df: DataFrame, days: Days, transform: Transform | None, by_date: bool
    ) -> DataFrame:
        """Filter to ``days``, rebalance unless ``by_date``, sort within partitions and apply ``transform``.

        Rebalancing writes a small date as one file and splits a large one across tasks. Sorting by account lets
        files and later shuffles compress away the repeats of its long ciphertext.
        """
        prepared_df = filter_by_dates(df, days, self.date_column)
        if not by_date:
            prepared_df = prepared_df.hint("rebalance", self.date_column)
        prepared_df = prepared_df.sortWithinPartitions(
            self.date_column, *get_identifier_columns(df)[:1]
        )
        return transform(prepared_df) if transform else prepared_df

    def _replace_batches(
        self, df: DataFrame, stale_df: DataFrame | None, transform: Transform | None
    ) -> None:
        """Replace the batches in ``df`` and ``stale_df``, preserving the other batches in the affected partitions."""
        keys = [*self.partition_by, *self.batch_by]

        def rebalance_and_sort(batch_df: DataFrame) -> DataFrame:
            return batch_df.hint("rebalance", *self.partition_by).sortWithinPartitions(
                *keys
            )

        output_df = (
            transform(rebalance_and_sort(df)) if transform else rebalance_and_sort(df)
        )
        replaced_keys = union_all(
            batch_df.select(*keys)
            for batch_df in (df, stale_df)
            if batch_df is not None
        )
        if existing_folders := self._folders_of(replaced_keys):
            self._declare(output_df.schema.toNullable())
            existing_df = self._read_folders(
                [folder.path for folder in existing_folders]
            )
            output_df = output_df.unionByName(
                rebalance_and_sort(
                    anti_join(existing_df, replaced_keys, keys, nulls_match=True)
                )
            )
        self._replace(output_df, existing_folders)

    def _replace(self, df: DataFrame, existing_folders: list[Location]) -> None:
        """Overwrite the partitions present in ``df``, and truncate any ``existing_folders`` that were not rewritten."""
        self._declare(df.schema.toNullable())
        files_before = {folder: folder.visible_names() for folder in existing_folders}
        self._overwrite(df)
        self._empty(
            [
                folder
                for folder, files in files_before.items()
                if files and folder.visible_names() == files
            ]
        )

    def _overwrite(self, df: DataFrame) -> None:
        self._writer(df, "dynamic").partitionBy(*self.partition_by).save(
            self.location.path
        )

    def _require_own_layout(self) -> None:
        if (
            stored_buckets := json.loads(self._description.read_text()).get("buckets")
        ) != self.buckets:
            raise ValueError(
                f"{self.location.path} is stored in {stored_buckets or 'no'} buckets, not {self.buckets or 0}."
            )

    def _declare(self, schema: StructType) -> None:
        """Validate and save the schema. Columns may be added, but existing ones can't change type or encryption key."""
        if self.exists():
            stored_schema = self.schema()
            self._require_own_layout()
            require_common_key(
                {
                    self.location.path: get_schema_key_id(stored_schema),
                    "the new batch": get_schema_key_id(schema),
                }
            )
        elif self.location.visible_names():
            raise ValueError(
                f"{self.location.path} holds other data, and will not be written to."
            )
        else:
            stored_schema = StructType()
        if mismatched_columns := [
            field.name for field in stored_schema if field not in schema.fields
        ]:
            raise ValueError(
                f"The rows do not fit the stored columns {mismatched_columns} of {self.location.path}."
            )
        if len(schema) > len(stored_schema):
            self._describe(schema)

    def _describe(self, schema: StructType) -> None:
        metadata = {
            "partition_by": self.partition_by,
            "buckets": self.buckets,
            "schema": schema.jsonValue(),
        }
        self._description.replace_text(json.dumps(metadata))

    def _empty(self, folders: list[Location]) -> None:
        """Truncate partitions by overwriting them with an empty DataFrame. A partitioned write leaves no data file."""
        if folders:
            empty_df = self.spark.range(0).selectExpr("id", "id AS part")
            writers = [
                self._writer(empty_df, "static").partitionBy("part") for _ in folders
            ]
            run_concurrently(
                self.spark,
                [
                    partial(writer.save, folder.path)
                    for writer, folder in zip(writers, folders)
                ],
            )

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        writer = df.write.format(self.file_format).mode("overwrite")
        return writer.options(partitionOverwriteMode=overwrite_mode, **self.options)


class ArchiveTable(Table):
    """A table stored as gzipped CSV for long-term access without Spark. Nulls stay distinct from empty strings."""

    file_format = "csv"
    options = {**CSV_OPTIONS, "compression": "gzip", "nullValue": r"\N"}


def _parse_prefixed_dates(prefix: str, names: list[str]) -> list[date]:
    return [
        date.fromisoformat(name.removeprefix(prefix))
        for name in names
        if name.startswith(prefix)
    ]


def _parse_partition_value(folder_name: str) -> str:
    value = unquote(folder_name.partition("=")[2])
    return "" if value == _DEFAULT_PARTITION else value
