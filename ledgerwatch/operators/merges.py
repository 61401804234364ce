"""Operators that merge new rows into existing data: upserts, insert-only merges and SCD Type 2 histories."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import anti_join


def upsert_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``new`` into ``old``, replacing rows with the same keys. Key comparison is null-safe."""
    return new.unionByName(anti_join(old, new, keys, nulls_match=True))


def insert_if_absent(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows of ``old``, plus the rows of ``new`` whose keys are not already present."""
    return upsert_by_key(new, old, keys)


def merge_scd2(
    open_versions: DataFrame | None,
    snapshots: DataFrame,
    batch_dates: Sequence[date],
    keys: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Merge full snapshots, one per ``table_date`` in ``batch_dates``, into the previously open SCD Type 2 versions.

    A version closes at the first snapshot in which its key is absent or a tracked column changes. The
    result contains the versions closed by these snapshots and those still open after the last one. All
    snapshots are processed in a single pass, and a key's window has at most one row per snapshot.
    """
    dates_expr = (
        "CAST(array("
        + ", ".join(f"DATE'{day}'" for day in batch_dates)
        + ") AS ARRAY<DATE>)"
    )
    position_expr = f"array_position({dates_expr}, table_date)"
    history = snapshots.selectExpr(
        *keys, *tracked_columns, "table_date AS valid_from", f"{position_expr} AS step"
    )
    if open_versions is not None:
        history = history.unionByName(
            open_versions.selectExpr(
                *keys, *tracked_columns, "valid_from", "0L AS step"
            )
        )

    window = Window.partitionBy(*keys).orderBy("step")
    tracked_values = F.struct(*tracked_columns)

    def is_unchanged_at(offset: int) -> Column:
        is_adjacent = (
            F.lead("step", offset).over(window).eqNullSafe(F.col("step") + offset)
        )
        return is_adjacent & F.lead(tracked_values, offset).over(window).eqNullSafe(
            tracked_values
        )

    return (
        history.withColumns(
            {"opens": ~is_unchanged_at(-1), "ends": ~is_unchanged_at(1)}
        )
        .withColumn(
            "valid_from",
            F.max(F.when(F.col("opens"), F.col("valid_from"))).over(window),
        )
        .filter("ends")
        .selectExpr(
            *keys,
            "valid_from",
            f"get({dates_expr}, int(step)) AS valid_to",
            *tracked_columns,
        )
    )
