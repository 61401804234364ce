"""Date and time expressions for the feeds' compact string formats. Invalid input yields null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(date_column: str, time_column: str) -> Column:
    """Build a timestamp from a date and an HHmmss string that may be missing leading zeros."""
    hhmmss = f"try_cast({time_column} AS INT)"
    return F.expr(
        f"""CASE WHEN octet_length({time_column}) IN (1, 2, 3, 4, 5, 6) AND btrim({time_column}, '0123456789') = '' THEN
                CASE WHEN {hhmmss} < 240000 AND {hhmmss} % 10000 < 6000 AND {hhmmss} % 100 < 60 THEN
                    CAST({date_column} AS TIMESTAMP_NTZ)
                    + CAST({hhmmss} DIV 10000 * 3600 + {hhmmss} DIV 100 % 100 * 60 + {hhmmss} % 100 AS INTERVAL SECOND)
                END
            END"""
    )


def parse_compact_date(text_expr: str) -> Column:
    """Parse a string expression as a yyyyMMdd date, requiring exactly eight digits."""
    return F.expr(
        rf"CASE WHEN {text_expr} RLIKE r'^(?!0000)[0-9]{{8}}\z' THEN try_to_date({text_expr}, 'yyyyMMdd') END"
    )


def second_of_day(timestamp: str) -> Column:
    return F.expr(
        f"hour({timestamp}) * 3600 + minute({timestamp}) * 60 + second({timestamp})"
    )


def seconds_between(start: str, end: str) -> Column:
    return F.expr(f"CAST({end} - {start} AS BIGINT)")


def minute_boundaries_between(start: str, end: str) -> Column:
    """Return the minutes between two timestamps truncated to the minute, e.g. 31 for 10:00:59 to 10:31:00."""
    return F.expr(
        f"(CAST({end} - {start} AS BIGINT) + second({start}) - second({end})) DIV 60"
    )
