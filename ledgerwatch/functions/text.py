"""Predicates and helpers for trimmed strings. Blank (empty) and null are distinct; "missing" means either."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def present(column: str) -> Column:
    return F.expr(f"{column} <> ''")


def is_in(column: str, codes: Iterable[str]) -> Column:
    """Check membership in a code set, using a single SQL expression to avoid one JVM call per code."""
    literals = ", ".join(quoted(code) for code in sorted(codes))
    return F.expr(f"{column} IN ({literals})") if literals else F.lit(False)


def matches(column: str, pattern: str) -> Column:
    r"""Check whether the entire string matches. Uses ``\z`` because ``$`` would accept a trailing newline."""
    return F.col(column).rlike(rf"^(?:{pattern})\z")


def flag(condition: Column | str) -> Column:
    """Convert a condition to a boolean flag, treating null as false."""
    return F.coalesce(
        F.expr(condition) if isinstance(condition, str) else condition, F.lit(False)
    )


def blank_if_null(column: str) -> Column:
    return F.expr(f"coalesce({column}, '')")


def null_if_blank(column: str) -> Column:
    return F.expr(f"nullif({column}, '')")
