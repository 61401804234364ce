"""Release a source table's daily batches once their row counts stop changing.

The source provides no completion signal, so it is polled at a fixed interval. A batch is considered
settled at the first poll where its row count is non-zero and unchanged from the previous poll.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ledgerwatch.operators.sets import union_all
from ledgerwatch.periods import DateSet
from ledgerwatch.sinks.tables import Table
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.sources.database import extract_batches
from ledgerwatch.streaming import batch_timers
from ledgerwatch.streaming.batch_timers import POLL_SECONDS, STALL_SECONDS
from ledgerwatch.streaming.triggers import (
    AVAILABLE_NOW_TRIGGER,
    HeartbeatSource,
    start_foreach_batch,
)

log = logging.getLogger(__name__)

_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"


def _ceil_to_poll(time_col: str) -> Column:
    return F.expr(
        f"bigint(ceil(CAST({time_col} - {_EPOCH} AS DECIMAL(20, 6)) / {POLL_SECONDS})) * {POLL_SECONDS} AS poll"
    )


def _poll_to_timestamp(poll_col: str) -> Column:
    return F.expr(f"{_EPOCH} + INTERVAL '1' SECOND * {poll_col}")


def batch_events(notices_df: DataFrame, heartbeats_df: DataFrame) -> DataFrame:
    """Build a stream of ``stalled`` and ``settled`` batch events from rows arriving in ``inserted_at`` order.

    A row or heartbeat implies that all polls before its own are complete, so the watermark delay is one second.
    Each batch's per-poll counts are kept in the state store, with a timeout at the next poll that could emit an event.
    Spark drops rows behind the watermark, so each count has a null event time and is paired with a heartbeat row.
    """
    extracted_df = extract_batches(notices_df, "notify_date").withColumnRenamed(
        "table_date", "batch_date"
    )
    return (
        union_all(
            [
                extracted_df.select("batch_date", _ceil_to_poll("inserted_at")),
                heartbeats_df.select(_ceil_to_poll("now")),
            ]
        )
        .where("poll IS NOT NULL")
        .mapInArrow(batch_timers.count_in_passing, batch_timers.COUNTS_SCHEMA)
        .withColumn("batch_date", F.explode(F.array("batch_date", F.lit(None))))
        .withColumn(
            "poll_time",
            F.when(F.col("batch_date").isNull(), F.timestamp_seconds("poll")),
        )
        .withWatermark("poll_time", "1 second")
        .groupBy("batch_date")
        .applyInPandasWithState(
            batch_timers.watch_batch,
            batch_timers.EVENTS_SCHEMA,
            batch_timers.STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def select_released_batches(settled_df: DataFrame) -> DataFrame:
    """Select the batches to release, skipping any that settled after a later-dated one so dates stay monotonic."""
    # There is one row per calendar day, so this window needs no partitioning.
    date_desc_window = Window.orderBy(F.desc("batch_date"))
    in_order_df = settled_df.withColumn(
        "is_first", F.col("poll") == F.min("poll").over(date_desc_window)
    ).where("is_first")
    return in_order_df.select(
        "batch_date",
        _poll_to_timestamp("poll").alias("released_at"),
        _poll_to_timestamp("first_poll").alias("first_seen"),
        "row_count",
        F.expr(f"poll - first_poll > {STALL_SECONDS} AS stalled"),
    )


@dataclass(frozen=True)
class StableBatchStream:
    """Monitors a table for stable batches. While the source is idle, call ``clock.tick`` to advance the watermark."""

    warehouse: Warehouse

    @property
    def released(self) -> Table:
        return self.warehouse.table("streamed/released_batches", ["batch_date"])

    @property
    def events(self) -> Table:
        """The table recording when each batch settled and, if it kept changing for too long, when it stalled."""
        return self.warehouse.table("streamed/batch_events", ["batch_date"])

    @property
    def clock(self) -> HeartbeatSource:
        return HeartbeatSource(self.warehouse.checkpoints / "stable_batches_clock")

    def start(
        self,
        notices_df: DataFrame,
        trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        events_df = batch_events(notices_df, self.clock.ticks())
        return start_foreach_batch(
            events_df, self.on_trigger, self.warehouse, "batch_events", trigger
        )

    def on_trigger(self, events_df: DataFrame, trigger_id: int) -> None:
        """Record events (at most two per batch) and releases. Only new rows are inserted, so retries are idempotent."""
        event_rows = events_df.select("batch_date", "event").collect()
        if stalled_days := DateSet(
            day for day, event in event_rows if event == "stalled"
        ):
            log.warning(
                "The notices of %s have kept changing for over %d seconds.",
                stalled_days,
                STALL_SECONDS,
            )
        if (
            days := DateSet(day for day, _ in event_rows)
        ) or not self.released.exists():
            self.events.insert_absent(events_df, days, ["batch_date", "event"])
            self.released.insert_absent(
                select_released_batches(self.events.read().where("event = 'settled'")),
                days,
                ["batch_date"],
            )
