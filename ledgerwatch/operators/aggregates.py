"""Aggregations. All use map-side partial aggregation, so a hot key reaches its reducer as one row per input task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.crypto import get_encrypted_columns

Expression = Column | str
"""A column or a SQL expression string."""


def _to_column(expression: Expression) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression


def _value_if(condition: Expression, value: str) -> Column:
    return (
        F.expr(f"IF({condition}, {value}, NULL)")
        if isinstance(condition, str)
        else F.when(condition, F.expr(value))
    )


def count_where(condition: Expression) -> Column:
    return F.count_if(_to_column(condition))


def sum_where(condition: Expression, column: str = "amount") -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if there are none."""
    return F.zeroifnull(F.sum(_value_if(condition, column)))


def min_where(condition: Expression, column: str = "ts") -> Column:
    return F.min(_value_if(condition, column))


def max_where(condition: Expression, column: str = "ts") -> Column:
    return F.max(_value_if(condition, column))


def latest_value(column: str, order_by: str, condition: str = "true") -> Column:
    """Return ``column`` from the matching row with the greatest ``order_by``. Ties go to the greatest value."""
    return F.expr(f"max(IF({condition}, struct({order_by}, {column}), NULL)).{column}")


def concat_distinct(column: Column | str, separator: str) -> Column:
    """Concatenate a group's sorted distinct values. For high-cardinality columns, use ``concat_members_by_key``."""
    return F.array_join(F.sort_array(F.collect_set(column)), separator)


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str | Column], **aggregations: Expression
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregations in a single pass."""
    return df.groupBy(*keys).agg(
        *(
            _to_column(expression).alias(name)
            for name, expression in aggregations.items()
        )
    )


def concat_members_by_key(
    df: DataFrame, keys: Sequence[str], member: str, separator: str, name: str
) -> DataFrame:
    """Concatenate each key's sorted distinct members for display in reports. Never use the result to join or count.

    Members are bucketed by prefix, and the buckets are sorted and concatenated in parallel.
    For a hot key, the final task then only has to concatenate the presorted buckets.
    Ciphertexts diverge much earlier than account numbers, so they use a shorter prefix.
    """
    prefix = F.expr(f"left({member}, {3 if get_encrypted_columns(df) else 8})").alias(
        "_stretch"
    )
    buckets = aggregate_by_key(
        df, [*keys, prefix], _text=concat_distinct(F.expr(member), separator)
    )
    sorted_texts = F.expr("sort_array(collect_list(struct(_stretch, _text)))._text")
    return aggregate_by_key(
        buckets.filter("_stretch IS NOT NULL"),
        keys,
        **{name: F.array_join(sorted_texts, separator)},
    )


def select_distinct(df: DataFrame, *columns: str | Column) -> DataFrame:
    return df.select(*columns).distinct()


def collect_distinct_dates(
    df: DataFrame, column: str | Column = "table_date"
) -> list[date]:
    """Collect the sorted distinct non-null dates. The result is bounded by the date range, not the table size."""
    return sorted(
        day for (day,) in select_distinct(df, column).collect() if day is not None
    )


def count_distinct_by_key(
    df: DataFrame, keys: Sequence[str], member: Sequence[str], **counts: Expression
) -> DataFrame:
    """For each key and condition, count the distinct members that have at least one matching row.

    Pre-aggregating to one row per key and member spreads a hot key across partitions, and avoids the
    Expand step in which Spark duplicates the input for every distinct aggregate.
    """
    member_flags = aggregate_by_key(
        df,
        [*keys, *member],
        **{
            name: F.bool_or(_to_column(condition)) for name, condition in counts.items()
        },
    )
    return aggregate_by_key(
        member_flags, keys, **{name: F.count_if(name) for name in counts}
    )


def aggregate_daily_then_total(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    daily_aggs: Mapping[str, Expression],
    total_aggs: Mapping[str, Expression],
) -> DataFrame:
    """Aggregate by key and day, then roll the daily results up by key."""
    return aggregate_by_key(
        aggregate_by_key(df, [*keys, date_column], **daily_aggs), keys, **total_aggs
    )


def select_top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *, lowest: bool = False
) -> DataFrame:
    """Return the highest (or lowest) row per key according to ``order_by``. Nulls sort lowest.

    The remaining columns break ties, so the result is deterministic across task retries.
    """
    tiebreakers = [column for column in df.columns if column not in (*keys, *order_by)]
    top_row_expr = (
        f"{'min' if lowest else 'max'}(struct({', '.join([*order_by, *tiebreakers])}))"
    )
    return aggregate_by_key(df, keys, _row=top_row_expr).selectExpr(*keys, "_row.*")
