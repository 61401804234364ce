"""Impact analysis: find the models and run dates that an added, changed or removed batch can affect."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import date

from ledgerwatch.periods import DateRange, DateSet
from ledgerwatch.plans.model import EventDateRange, Model, InputRangeFn
from ledgerwatch.settings import Settings
from ledgerwatch.sources.batches import Batch, Batches


def select_input_batches(
    batches: Iterable[Batch],
    input_range: InputRangeFn | Mapping[str, InputRangeFn],
    run_dates: DateRange,
    arguments: Mapping[str, object],
) -> list[Batch]:
    """Return the batches that a model with the given input range and arguments reads for ``run_dates``."""
    if isinstance(input_range, Mapping):
        batches_by_section = {
            name: [batch for batch in batches if batch.section == name]
            for name in input_range
        }
        return [
            batch
            for name, section_batches in batches_by_section.items()
            for batch in select_input_batches(
                section_batches, input_range[name], run_dates, arguments
            )
        ]
    load_dates = input_range(run_dates)
    event_window = (
        input_range.window(run_dates, arguments)
        if isinstance(input_range, EventDateRange)
        else None
    )
    return [
        batch
        for batch in batches
        if batch.day in load_dates
        and (event_window is None or batch.has_events_in(event_window))
    ]


def find_affected_dates(
    models: Iterable[Model],
    old_batches: Mapping[str, Batches],
    new_batches: Mapping[str, Batches],
    rerun_dates: Mapping[Model, Collection[date]],
    run_dates: Collection[date],
    settings: Settings,
) -> dict[Model, DateSet]:
    """Return each model's ``rerun_dates`` plus the ``run_dates`` whose inputs changed, directly or transitively.

    ``models`` must be in topological order.
    """
    affected: dict[Model, DateSet] = {}

    def get_changed_batches(source: str | Model) -> Collection[Batch]:
        if isinstance(source, str):
            return (
                old_batches[source] ^ new_batches[source]
                if source in new_batches
                else ()
            )
        if (feed := source.batches_of) in new_batches:
            return [
                batch
                for batch in old_batches[feed] | new_batches[feed]
                if batch.day in affected[source]
            ]
        return [Batch(day, "", "", frozenset([day])) for day in affected[source]]

    for model in models:
        arguments, stale_dates = settings.arguments(model.name, model.build), set(
            rerun_dates.get(model, ())
        )
        for source, input_range in model.reads():
            if changed_batches := get_changed_batches(source):
                stale_dates.update(
                    day
                    for day in run_dates
                    if select_input_batches(
                        changed_batches, input_range, DateRange.day(day), arguments
                    )
                )
        if model.previous:
            impact_ranges = [
                DateRange(day, model.felt_until(day)) for day in stale_dates
            ]
            stale_dates = {
                day
                for day in run_dates
                if any(day in impact_range for impact_range in impact_ranges)
            }
        affected[model] = DateSet(stale_dates)
    return affected
