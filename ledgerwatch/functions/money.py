"""Exact arithmetic on monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_amount(column: str) -> Column:
    """Truncate an amount toward zero."""
    return F.col(column).cast("bigint")


def safe_ratio(
    dividend: str, divisor: str, *, scale: int = 1, default: float = 0.0
) -> Column:
    """Return ``scale * dividend / divisor`` to two decimal places, or ``default`` for a zero or null divisor.

    Ties round away from zero. The result is compared against thresholds, so it uses integer arithmetic:
    a floating-point quotient such as 201 / 200 can fall on either side of the rounding boundary.
    """
    abs_dividend = f"abs(CAST({dividend} AS DECIMAL(22, 2)))"
    abs_divisor = f"abs(CAST({divisor} AS DECIMAL(22, 2)))"
    adjusted_dividend = f"({200 * scale} * {abs_dividend} + {abs_divisor})"
    hundredths = f"({adjusted_dividend} - {adjusted_dividend} % (2 * {abs_divisor})) / (2 * {abs_divisor})"
    signed_factor = f"IF((({dividend}) < 0) = (({divisor}) < 0), 0.01, -0.01)"
    return F.expr(
        f"IF(({divisor}) <> 0, double(CAST({hundredths} AS DECIMAL(30, 0)) * {signed_factor}), double({default}))"
    )


def divide_or_zero(dividend: str, divisor: str) -> Column:
    """Return the unrounded quotient, or 0 if the divisor is 0."""
    return F.expr(f"IF({divisor} = 0, 0D, double({dividend}) / {divisor})")
