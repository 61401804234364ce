"""Extract daily batches from an external table, using the date prefix of a string column as the batch date."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.clock import parse_compact_date
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.filters import filter_by_dates
from ledgerwatch.periods import ALL_DAYS, DateRange
from ledgerwatch.sources.feeds import trim_string_columns


def read_jdbc_batches(
    spark: SparkSession,
    url: str,
    table: str,
    date_column: str,
    days: DateRange,
    slices: Sequence[str] = ("1 = 1",),
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the batches for ``days`` over JDBC, with predicate pushdown and one connection per day and slice.

    ``slices`` are predicates in the database's SQL dialect that partition a large day without overlaps or gaps.
    """
    if not re.fullmatch(r'\w+|"\w+"', date_column):
        raise ValueError(f"Not a column name: {date_column}")
    predicates = [
        f"LTRIM({date_column}) LIKE '{day:%Y%m%d}%' AND ({condition})"
        for day in days
        for condition in slices
    ]
    df = spark.read.jdbc(
        url, table, predicates=predicates, properties=dict(properties or {})
    )
    return trim_string_columns(df.toDF(*map(str.lower, df.columns)))


def extract_batches(
    source_df: DataFrame, date_column: str, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Parse the yyyyMMdd prefix of ``date_column`` into ``table_date`` and keep the rows within ``days``."""
    return filter_by_dates(
        source_df.withColumn(
            "table_date", parse_compact_date(f"left({date_column}, 8)")
        ),
        days,
    )


def count_pending_rows(
    source_df: DataFrame, date_column: str, daily_watermark: str, monthly_watermark: str
) -> DataFrame:
    """Count the rows per day and per month past the high watermarks, which are yyyyMMdd and yyyyMM strings."""
    prefix = F.substring(date_column, 1, 8).alias("prefix")
    prefix_counts_df = aggregate_by_key(
        source_df, [prefix], row_count=F.count("*"), last_inserted=F.max("inserted_at")
    )
    watermark = F.when(F.col("freq") == "daily", daily_watermark).otherwise(
        monthly_watermark
    )
    pending_df = prefix_counts_df.selectExpr(
        """stack(2, 'daily', prefix, prefix,
                    'monthly', left(prefix, 6), left(prefix, 6) || '01') AS (freq, batch, first_day)""",
        "row_count",
        "last_inserted",
    ).filter(parse_compact_date("first_day").isNotNull() & (F.col("batch") > watermark))
    return aggregate_by_key(
        pending_df,
        ["freq", "batch"],
        row_count=F.sum("row_count"),
        last_inserted=F.max("last_inserted"),
    )
