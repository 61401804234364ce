"""Date ranges and date sets, used to express run dates and lookback windows."""

from __future__ import annotations

import calendar
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_days(day: date, days: int) -> date:
    """Add days to a date, clamping to ``date.min`` and ``date.max`` so that open-ended ranges can be shifted."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def month_start(day: date, months: int = 0) -> date:
    """Return the first day of the month that is ``months`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class DateRange:
    """The inclusive date range ``first..last``. It is empty when ``first`` is after ``last``."""

    first: date
    last: date

    @classmethod
    def day(cls, day: date) -> DateRange:
        return cls(day, day)

    @classmethod
    def trailing(cls, day: date, lookback_days: int) -> DateRange:
        return cls(add_days(day, -lookback_days), day)

    @classmethod
    def month(cls, day: date) -> DateRange:
        return cls(
            month_start(day),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    @classmethod
    def month_to_date(cls, day: date) -> DateRange:
        return cls(month_start(day), day)

    @classmethod
    def spanning(cls, days: Iterable[date]) -> DateRange:
        days = list(days)
        return cls(min(days, default=date.max), max(days, default=date.min))

    @property
    def span(self) -> DateRange:
        return self

    def shift(self, days: int) -> DateRange:
        return DateRange(add_days(self.first, days), add_days(self.last, days))

    def reach_back(self, days: int) -> DateRange:
        return DateRange(add_days(self.first, -days), self.last)

    def holds(self, column: str) -> Column:
        """Return a predicate for a date column being in this range. Literal bounds allow scans to be pruned."""
        return F.expr(
            f"{column} >= DATE'{self.first}' AND {column} <= DATE'{self.last}'"
        )

    def each_between(self, start_expr: str, end_expr: str) -> Column:
        """Explode to one row per day of this range between two date expressions, or none if there is no overlap."""
        lower = f"greatest({start_expr}, DATE'{self.first}')"
        upper = f"least({end_expr}, DATE'{self.last}')"
        return F.expr(
            f"explode(CASE WHEN {start_expr} <= {end_expr} AND {lower} <= {upper} THEN sequence({lower}, {upper}) END)"
        )

    def __and__(self, other: DateRange) -> DateRange:
        return DateRange(max(self.first, other.first), min(self.last, other.last))

    def __or__(self, other: DateRange) -> DateRange:
        """Return the smallest range that covers both ranges."""
        if not self or not other:
            return self or other
        return DateRange(min(self.first, other.first), max(self.last, other.last))

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def __iter__(self) -> Iterator[date]:
        return (add_days(self.first, offset) for offset in range(len(self)))

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"


class DateSet(frozenset[date]):
    """A possibly non-contiguous set of dates, usable in place of a range to filter rows or partitions by date."""

    @property
    def span(self) -> DateRange:
        return DateRange.spanning(self)

    def ranges(self) -> list[DateRange]:
        """Return the ranges of consecutive dates, in ascending order."""
        groups = groupby(
            enumerate(sorted(self)),
            key=lambda indexed_day: indexed_day[1].toordinal() - indexed_day[0],
        )
        return [DateRange.spanning(day for _, day in group) for _, group in groups]

    def holds(self, column: str) -> Column:
        if len(self) == len(self.span):
            return self.span.holds(column)
        literals = ", ".join(f"DATE'{day}'" for day in sorted(self))
        return F.expr(f"{column} IN ({literals})")

    def __str__(self) -> str:
        return ", ".join(map(str, self.ranges())) or "no dates"


Days = DateRange | DateSet

ALL_DAYS = DateRange(date.min, date.max)
NO_DAYS = DateRange(date.max, date.min)
