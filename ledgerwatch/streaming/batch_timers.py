"""Executor-side functions for batch stability detection: map-side counting and per-batch state and timers.

Poll times are Unix timestamps in whole seconds, based on the source system's clock.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POLL_SECONDS = 300
STALL_SECONDS = 7200

COUNTS_SCHEMA = "batch_date date, poll long, new_rows long"
STATE_SCHEMA = "polls array<long>, counts array<long>, has_stalled boolean"
EVENTS_SCHEMA = (
    "batch_date date, event string, poll long, first_poll long, row_count long"
)


def count_in_passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's rows to ``COUNTS_SCHEMA`` before the shuffle.

    This avoids skew, since nearly all rows in a micro-batch share one batch date. Spark does not allow a built-in
    streaming aggregation before a custom stateful operator.
    """
    for batch in batches:
        counts = (
            pa.table(batch)
            .group_by(["batch_date", "poll"], use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from counts.rename_columns({"count_all": "new_rows"}).to_batches()


def watch_batch(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a batch's state on new counts or a timeout, and emit any ``stalled`` or ``settled`` event that is due.

    Polls up to the watermark are treated as complete. A settled batch keeps an empty state, so later rows are ignored.
    """
    (batch_date,), (polls, counts, has_stalled) = key, state.getOption or (
        None,
        None,
        False,
    )
    if batch_date is None or polls == []:
        return
    counts_by_poll = Counter(dict(zip(polls or (), counts or ())))
    for frame in frames:
        counts_by_poll.update(frame.groupby("poll")["new_rows"].sum().to_dict())

    first_poll = idle_poll = min(counts_by_poll)
    while idle_poll in counts_by_poll:
        idle_poll += POLL_SECONDS
    stall_poll = first_poll + STALL_SECONDS + POLL_SECONDS
    watermark = state.getCurrentWatermarkMs() // 1000
    timers = {"settled": idle_poll} | (
        {"stalled": stall_poll} if stall_poll <= idle_poll and not has_stalled else {}
    )
    due_events = {event: poll for event, poll in timers.items() if poll <= watermark}

    if "settled" in due_events:
        state.update(([], [], False))
    else:
        state.update(
            (
                list(counts_by_poll),
                list(counts_by_poll.values()),
                has_stalled or "stalled" in due_events,
            )
        )
        state.setTimeoutTimestamp(
            1000 * min(poll for poll in timers.values() if poll > watermark)
        )
    for event, poll in due_events.items():
        row_count = sum(
            count for seen_at, count in counts_by_poll.items() if seen_at <= poll
        )
        yield pd.DataFrame(
            [
                dict(
                    batch_date=batch_date,
                    event=event,
                    poll=poll,
                    first_poll=first_poll,
                    row_count=row_count,
                )
            ]
        )
