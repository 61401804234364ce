"""Union and explode operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_distinct(tables: Iterable[DataFrame], *columns: str) -> DataFrame:
    """Return the distinct values of ``columns`` across all tables."""
    return union_all(table.select(*columns) for table in tables).distinct()


def union_with_source(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union the named tables, recording each row's table name in ``source_column``."""
    return union_all(
        table.select(F.lit(name).alias(source_column), "*")
        for name, table in tables.items()
    )


def explode_members(
    df: DataFrame, column: str, output_column: str, separator: str = ","
) -> DataFrame:
    """Explode a delimited string column into one row per distinct, trimmed, non-blank element."""
    elements = F.array_distinct(
        F.transform(
            F.split(column, rf"\Q{separator}\E"), lambda element: F.trim(element)
        )
    )
    return (
        df.withColumn(output_column, F.explode(elements))
        .filter(f"{output_column} <> ''")
        .drop(column)
    )
