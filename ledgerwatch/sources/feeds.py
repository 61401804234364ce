"""The feed tables that the models read."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.crypto import get_encrypted_columns, get_schema_key_id
from ledgerwatch.functions.identity import branch_prefix
from ledgerwatch.functions.text import is_in, quoted
from ledgerwatch.sources.batches import (
    Batches,
    FileSet,
    Manifest,
    collect_batches,
    compute_file_stats,
)
from ledgerwatch.sources.schemas import SCHEMAS
from ledgerwatch.storage import Location


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim every unencrypted string column. All downstream code assumes trimmed values."""
    columns_to_trim = {
        name for name, dtype in df.dtypes if dtype == "string"
    }.difference(get_encrypted_columns(df))
    return df.selectExpr(
        *(
            f"trim({name}) AS {name}" if name in columns_to_trim else name
            for name in df.columns
        )
    )


@dataclass(frozen=True)
class Feeds:
    """A folder with one Parquet table per feed. Each ``<name>.parquet`` is a file or a folder in any layout."""

    spark: SparkSession
    folder: str

    def as_stored(self, name: str) -> DataFrame:
        """Read a feed with its declared schema, without trimming strings."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return trim_string_columns(self.as_stored(name))

    def having(self, name: str, column: str, values: Iterable[str]) -> DataFrame:
        """Return a feed's rows whose trimmed ``column`` is in ``values``.

        Filters on trimmed strings cannot be pushed down to Parquet, so a ``contains`` prefilter is applied first.
        """
        values = list(values)
        prefilter = " OR ".join(
            f"contains({column}, {quoted(value)})" for value in values
        )
        return trim_string_columns(self.as_stored(name).filter(prefilter)).filter(
            is_in(column, values)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def key(self, name: str) -> str | None:
        """Return the encryption key ID of a feed's identifiers as read, or None if they are plaintext."""
        return None

    def file_sets(self, name: str) -> list[FileSet]:
        """Return the file sets that make up a feed."""
        return [FileSet([self.path(name)], partial(Feeds.as_stored, self, name))]

    def batches(self, name: str, manifest_root: Location) -> Batches:
        """Return a feed's current batches, caching its file statistics under ``manifest_root``."""
        return collect_batches(
            Manifest(manifest_root / name, name).shares(self.file_sets(name))
        )


@dataclass(frozen=True)
class DataFrameFeeds(Feeds):
    """Feeds supplied as DataFrames, such as catalog tables, with a fallback to the folder for the rest."""

    supplied: Mapping[str, DataFrame]

    def as_stored(self, name: str) -> DataFrame:
        return self.supplied[name] if name in self.supplied else super().as_stored(name)

    def key(self, name: str) -> str | None:
        return (
            get_schema_key_id(self.supplied[name].schema)
            if name in self.supplied
            else None
        )

    def batches(self, name: str, manifest_root: Location) -> Batches:
        """Return a feed's current batches. A supplied DataFrame is hashed in full, as its new rows cannot be identified."""
        if name in self.supplied:
            return collect_batches(compute_file_stats(self.supplied[name], name))
        return super().batches(name, manifest_root)


def get_lookup_entries(
    lookup_lists_df: DataFrame, *list_names: str, entry: str = "entry"
) -> DataFrame:
    """Return the non-empty entries of the given lookup lists, renaming the entry column to the caller's join key."""
    return (
        lookup_lists_df.filter(is_in("list_name", list_names))
        .filter("entry <> ''")
        .withColumnRenamed("entry", entry)
    )


def get_remote_branches(lookup_lists_df: DataFrame) -> DataFrame:
    return get_lookup_entries(lookup_lists_df, "remote_branch").select(
        branch_prefix("entry").alias("branch")
    )
