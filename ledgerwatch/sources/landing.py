"""Scan the landing folder, filter and deduplicate its files, and check which batches are complete."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.clock import parse_compact_date
from ledgerwatch.functions.text import is_in, quoted
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.joins import join_lookup, semi_join
from ledgerwatch.sources.layouts import DELIVERIES, DeliverySpec

BATCH_KEYS = ("site", "feed", "batch_date")
MIN_FILE_AGE = timedelta(seconds=60)
"""A file modified more recently than this may still be being written."""


def scan_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the files ``<folder>/<site>/<feed>/<name>`` with the ``landing_files`` schema. Contents are read only if used."""
    return (
        spark.read.format("binaryFile")
        .load(folder, recursiveFileLookup=True)
        .selectExpr(
            "path",
            "split_part(path, '/', -3) AS site",
            "split_part(path, '/', -2) AS feed",
            "split_part(path, '/', -1) AS file_name",
            "CAST(modificationTime AS TIMESTAMP_NTZ) AS modified_at",
            "content",
        )
    )


def value_by_feed(
    deliveries: Sequence[DeliverySpec], value_fn: Callable[[DeliverySpec], Column]
) -> Column:
    """Return a column that evaluates ``value_fn`` for the delivery matching the row's ``feed``, or null if none does."""
    return F.coalesce(
        *(
            F.when(F.col("feed") == delivery.feed, value_fn(delivery))
            for delivery in deliveries
        )
    )


def _expected_pieces(deliveries: Sequence[DeliverySpec]) -> Column:
    return value_by_feed(
        deliveries,
        lambda delivery: F.expr(
            f"array({', '.join(map(quoted, delivery.pieces or ['']))})"
        ),
    )


def filter_stable_files(
    files_df: DataFrame,
    poll_time: datetime,
    deliveries: Sequence[DeliverySpec] = DELIVERIES,
) -> DataFrame:
    """Keep validly named files at least ``MIN_FILE_AGE`` old, parsing ``batch_date`` and ``piece`` from their names."""

    def extract_date(delivery: DeliverySpec) -> Column:
        if delivery.monthly:
            return F.expr("regexp_substr(file_name, '[0-9]{6}') || '01'")
        return F.expr("regexp_substr(file_name, '[0-9]{8}')")

    def extract_piece(delivery: DeliverySpec) -> Column:
        return (
            F.regexp_extract("file_name", r"_([^_]*)_[^_]*\z", 1)
            if delivery.pieces
            else F.lit("")
        )

    return (
        files_df.filter(is_in("feed", [delivery.feed for delivery in deliveries]))
        .filter(f"modified_at <= TIMESTAMP_NTZ'{poll_time - MIN_FILE_AGE}'")
        .filter(
            F.col("file_name").startswith(
                value_by_feed(deliveries, lambda delivery: F.lit(delivery.prefix))
            )
        )
        .filter(
            F.col("file_name").endswith(
                value_by_feed(deliveries, lambda delivery: F.lit(delivery.extension))
            )
        )
        .withColumns(
            {
                "batch_date": value_by_feed(deliveries, extract_date),
                "piece": value_by_feed(deliveries, extract_piece),
            }
        )
        .withColumn("batch_date", parse_compact_date("batch_date"))
        .filter(
            F.col("batch_date").isNotNull()
            & F.array_contains(_expected_pieces(deliveries), F.col("piece"))
        )
    )


def deduplicate_files(stable_df: DataFrame) -> DataFrame:
    """Return the ``path`` and ``file_name`` of the earliest copy of each batch piece, and the number of ``copies``."""
    pieces_df = aggregate_by_key(
        stable_df,
        [*BATCH_KEYS, "piece"],
        copies="count(*)",
        first="min(struct(modified_at, path, file_name))",
    )
    return pieces_df.select(
        *BATCH_KEYS, "piece", "copies", "first.path", "first.file_name"
    )


def discover_batches(
    deduplicated_df: DataFrame, deliveries: Sequence[DeliverySpec] = DELIVERIES
) -> DataFrame:
    """Return one row per batch with its selected ``paths`` and missing pieces. The delivery spec bounds these lists."""
    batches_df = aggregate_by_key(
        deduplicated_df,
        BATCH_KEYS,
        file_count=F.sum("copies"),
        chosen_files=F.array_join(F.sort_array(F.collect_list("file_name")), ","),
        pieces=F.collect_list("piece"),
        paths=F.collect_list("path"),
    )
    missing_pieces = F.array_except(_expected_pieces(deliveries), "pieces")
    readiness_columns = {
        "missing_pieces": F.array_join(missing_pieces, ","),
        "is_ready": F.size(missing_pieces) == 0,
    }
    return batches_df.withColumns(readiness_columns).drop("pieces")


def get_batch_files(batches_df: DataFrame, stable_df: DataFrame) -> DataFrame:
    """Return the selected files, with their contents, for the given batches from ``discover_batches``."""
    return semi_join(
        stable_df, batches_df.select(F.explode("paths").alias("path")), ["path"]
    )


def find_conflicting_copies(stable_df: DataFrame) -> DataFrame:
    """Find ignored duplicates whose content differs from the selected file's. These may be intended as corrections."""
    piece_keys = [*BATCH_KEYS, "piece"]
    copies_df = stable_df.selectExpr(
        *piece_keys, "path", "modified_at", "sha2(content, 256) AS digest"
    )
    earliest_df = aggregate_by_key(
        copies_df, piece_keys, chosen="min(struct(modified_at, path, digest))"
    )
    return (
        join_lookup(copies_df, earliest_df, piece_keys)
        .filter("digest <> chosen.digest")
        .selectExpr(*piece_keys, "path", "modified_at", "chosen.path AS chosen_path")
    )
