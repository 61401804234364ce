"""Row filters for date ranges, required keys, formats and value ranges."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.text import flag, matches
from ledgerwatch.periods import Days

Band = Mapping[str, tuple[float | None, float | None]]
"""Inclusive ``(min, max)`` bounds by column name. None leaves that side unbounded."""


def filter_by_dates(df: DataFrame, days: Days, column: str = "table_date") -> DataFrame:
    """Keep rows whose date, by default the load date, is in ``days``."""
    return df.filter(days.holds(column))


def filter_latest_batch(df: DataFrame, column: str = "table_date") -> DataFrame:
    """Keep only the latest batch. Its date is collected first to enable partition pruning."""
    latest_date = df.agg(F.max(column)).first()[0]
    return df.filter(F.col(column) == F.lit(latest_date))


def drop_missing_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows in which any of the columns is null or an empty string."""
    return df.filter(" AND ".join(f"{column} <> ''" for column in columns))


def validate_formats(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Add a flag ``<column>_valid`` for each column, true where the whole value matches its pattern."""
    return df.withColumns(
        {
            f"{name}_valid": flag(matches(name, pattern))
            for name, pattern in patterns.items()
        }
    )


def in_band(band: Band) -> Column:
    predicates = [
        f"{column} {operator} {bound}"
        for column, bounds in band.items()
        for operator, bound in zip((">=", "<="), bounds)
        if bound is not None
    ]
    return F.expr(" AND ".join(predicates) or "true")


def filter_by_bands(df: DataFrame, bands: Iterable[Band]) -> DataFrame:
    """Keep rows that satisfy all the bounds of at least one band."""
    in_any_band = F.lit(False)
    for band in bands:
        in_any_band |= in_band(band)
    return df.filter(in_any_band)
