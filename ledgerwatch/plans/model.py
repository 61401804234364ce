"""Model definitions: a DataFrame transformation, its inputs and its write mode."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum, auto

from pyspark.sql import DataFrame

from ledgerwatch.periods import ALL_DAYS, DateRange, Days, add_days, month_start
from ledgerwatch.sources.schemas import SCHEMAS

BuildFn = Callable[..., DataFrame]

InputRangeFn = Callable[[DateRange], DateRange]
"""Maps a range of run dates to the range of input dates they need."""


def same_days(days: DateRange) -> DateRange:
    return days


def day_before(days: DateRange) -> DateRange:
    return days.shift(-1)


def eve_of_first(days: DateRange) -> DateRange:
    return DateRange.day(days.first).shift(-1)


def so_far(days: DateRange) -> DateRange:
    return DateRange(date.min, days.last)


def month_so_far(days: DateRange) -> DateRange:
    return DateRange(month_start(days.first), days.last)


def afterwards(days: DateRange) -> DateRange:
    return DateRange(add_days(days.first, 1), date.max)


def all_stored(days: DateRange) -> DateRange:
    return ALL_DAYS


def lookback_range(days_before: int) -> InputRangeFn:
    return lambda days: days.reach_back(days_before)


@dataclass(frozen=True)
class EventDateRange:
    """Input range for an event-time rule: rows with event dates in ``events``, from batches dated within ``loaded``.

    Rows can arrive arbitrarily late, so the batches containing those event dates are looked up. If the window
    depends on a rule parameter, ``tuned`` builds the range function from the rule's arguments and overrides ``events``.
    """

    events: InputRangeFn = same_days
    loaded: InputRangeFn = all_stored
    tuned: Callable[..., InputRangeFn] | None = None

    def __call__(self, days: DateRange) -> DateRange:
        return self.loaded(days)

    def window(self, days: DateRange, rule_params: Mapping[str, object]) -> DateRange:
        return (self.tuned(**rule_params) if self.tuned else self.events)(days)


def forever(day: date) -> date:
    return date.max


class Keep(Enum):
    """How a write treats the rows already stored for the same dates."""

    NOT_STORED = auto()
    REPLACE = auto()
    UPSERT = auto()
    INSERT_ABSENT = auto()


@dataclass(frozen=True, eq=False)
class Model:
    """A table computed by ``build(*inputs, days)``.

    Attributes:
        keys: Merge key columns for ``UPSERT`` and ``INSERT_ABSENT``.
        per_day: ``build`` takes a single date instead of a range, and that date becomes the rows' ``table_date``.
        batches_of: The model is partitioned by this feed's batch dates instead of by run date.
        previous: Marks the model as rolling state. ``build`` receives these dates of its own table as ``previous``.
        felt_until: Maps a date to the last date that a change in its rolling state can affect.
        cumulative: Each date stores only new rows; the list for a date is all rows up to and including it.
        watchlist: The model starts on ``watchlist_start`` instead of ``history_start``.
        leaps: The rolling state may skip dates: ``build`` takes all days since the last state and returns one new state.
        splits: Each account's batch is evaluated independently, so the parts of a clustered first input can run separately.
        by_date: Each task of the ``build`` output holds only a few dates, so rows are written without a shuffle.
        tests: Required ledger columns that some deliveries lack. Without them, the model matches nothing.
    """

    name: str
    build: BuildFn
    inputs: Sequence[ModelInput]
    keep: Keep = Keep.REPLACE
    keys: tuple[str, ...] = ()
    per_day: bool = False
    batches_of: str | None = None
    previous: InputRangeFn | None = None
    felt_until: Callable[[date], date] = forever
    cumulative: bool = False
    watchlist: bool = False
    leaps: bool = False
    splits: bool = False
    by_date: bool = False
    tests: tuple[str, ...] = ()

    def reads(
        self,
    ) -> list[tuple[str | Model, InputRangeFn | Mapping[str, InputRangeFn]]]:
        return [
            source if isinstance(source, tuple) else (source, same_days)
            for source in self.inputs
        ]

    def listed_on(self, days: Days) -> Days:
        """Return the partition dates that make up the list for the given run dates."""
        return so_far(days.span) if self.cumulative else days

    def upstream(self) -> list[tuple[Model, InputRangeFn]]:
        return [
            (source, input_range)
            for source, input_range in self.reads()
            if isinstance(source, Model)
        ]


ModelInput = str | Model | tuple[str | Model, InputRangeFn | Mapping[str, InputRangeFn]]
"""A feed name or upstream model, with an optional input range (default: the run dates). Lookup lists take one per list.

A feed is always passed unfiltered; its input range determines which run dates a change in the feed affects.
"""


def build_upstream_graph(models: Iterable[Model]) -> dict[Model, list[Model]]:
    """Map the given models and all their transitive dependencies to their direct upstream models."""
    graph: dict[Model, list[Model]] = {}
    for model in models:
        graph[model] = [source for source, _ in model.upstream()]
        graph.update(build_upstream_graph(graph[model]))
    return graph


def get_upstream_feeds(models: Iterable[Model]) -> list[str]:
    """Return the feeds that the models depend on, directly or transitively, with the ledgers first."""
    sources = {
        source for model in build_upstream_graph(models) for source, _ in model.reads()
    }
    return [name for name in SCHEMAS if name in sources]
