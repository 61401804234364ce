"""Tracking of a table's completed dates, so that a restarted job can skip them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date

from ledgerwatch.periods import DateRange, DateSet, Days
from ledgerwatch.storage import Location


class ProgressLog:
    """A log of numbered marker files, each marking a date range as done or reopened. A date's latest entry wins.

    Each entry is encoded entirely in the name of an empty file, so a crash cannot leave a partial entry.
    """

    def __init__(self, folder: Location):
        self._folder = folder

    def finished(self) -> set[date]:
        finished_days: set[date] = set()
        for state, days in self._records():
            finished_days = (
                finished_days.union(days)
                if state == "done"
                else {day for day in finished_days if day not in days}
            )
        return finished_days

    def ever_finished(self) -> DateSet:
        return DateSet(day for _, days in self._records() for day in days)

    def ever_reopened(self, days: DateRange) -> bool:
        return any(
            state == "reopened" and logged_days & days
            for state, logged_days in self._records()
        )

    def unfinished(self, days: Iterable[date]) -> DateSet:
        return DateSet(set(days) - self.finished())

    def finish(self, days: Iterable[date]) -> None:
        self._record("done", DateSet(days))

    def reopen(self, days: Days) -> None:
        self._record("reopened", DateSet(day for day in self.finished() if day in days))

    def _records(self) -> Iterator[tuple[str, DateRange]]:
        for name in self._folder.names():
            _, state, first, last = name.split("_")
            yield state, DateRange(date.fromisoformat(first), date.fromisoformat(last))

    def _record(self, state: str, days: DateSet) -> None:
        for seq_no, date_range in enumerate(
            days.ranges(), start=len(self._folder.names()) if days else 0
        ):
            (
                self._folder
                / f"{seq_no:08d}_{state}_{date_range.first}_{date_range.last}"
            ).write_text("")
