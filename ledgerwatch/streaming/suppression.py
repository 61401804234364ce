"""Suppress morning alerts that were already sent the previous evening, when both feeds are streams.

The feeds arrive independently. A candidate is buffered in a stream-stream join until the watermark *closes* its run
date, and is sent if no evening alert has matched it by then. Closed dates are evicted from state, so the join drops
late rows for them. All input rows are therefore also written directly to a journal, which a reconciliation step uses
to correct those dates.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.crypto import Cipher, mark_identifiers_encrypted
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.filters import drop_missing_keys
from ledgerwatch.operators.joins import anti_join
from ledgerwatch.operators.sets import union_all, union_with_source
from ledgerwatch.periods import ALL_DAYS, DateRange, DateSet, Days
from ledgerwatch.prepare.warnings import ACCOUNT_DAY_KEYS
from ledgerwatch.rules.same_day import PASS_THROUGH_METRICS
from ledgerwatch.sinks.progress import ProgressLog
from ledgerwatch.sinks.tables import Table
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.streaming.triggers import (
    AVAILABLE_NOW_TRIGGER,
    HeartbeatSource,
    start_foreach_batch,
)

ALERT_SCHEMAS = {
    "morning_candidates": f"table_date date, act_no string, {' long, '.join(PASS_THROUGH_METRICS)} long",
    "evening_alerts": "table_date date, act_no string",
}


def _add_event_time(
    df: DataFrame, heartbeats_df: DataFrame, side: str, watermark_delay_days: int
) -> DataFrame:
    """Union the rows with heartbeats and set a watermark, using the run date as event time.

    A heartbeat's account number starts with a space, so it never matches in the join. Spark would optimize
    the heartbeat away if that value were null or constant.
    """
    combined_df = union_all(
        [
            df,
            heartbeats_df.selectExpr(
                "date(now) AS table_date", f"' {side} ' || now AS act_no"
            ),
        ]
    )
    timestamped_df = combined_df.withColumn(
        "run_time", F.expr("timestamp_seconds(86400L * unix_date(table_date))")
    )
    return timestamped_df.withWatermark("run_time", f"{watermark_delay_days} days")


def build_journal_stream(
    candidates_df: DataFrame,
    sent_df: DataFrame,
    heartbeats_df: DataFrame,
    watermark_delay_days: int,
) -> DataFrame:
    """Build the stream of journal entries. Evening alerts take the run date of the morning they suppress.

    The ``entry`` column is ``candidate`` or ``evening`` for an input row, ``sent`` for an unsuppressed candidate,
    and ``closed`` for a heartbeat on a closed date.
    """
    candidates_df = drop_missing_keys(candidates_df, "act_no").filter(
        "table_date IS NOT NULL"
    )
    sent_df = (
        drop_missing_keys(sent_df, "act_no")
        .selectExpr("table_date + 1 AS table_date", "act_no")
        .dropna()
    )
    morning_df = _add_event_time(
        candidates_df, heartbeats_df, "morning", watermark_delay_days
    )
    evening_df = _add_event_time(
        sent_df, heartbeats_df, "evening", watermark_delay_days
    )
    evening_df = evening_df.selectExpr("act_no AS sent_act", "run_time AS sent_for")
    joined_df = morning_df.join(
        evening_df, F.expr("act_no = sent_act AND run_time = sent_for"), "left"
    )
    unmatched_df = joined_df.filter("sent_act IS NULL")
    decisions_df = unmatched_df.selectExpr(
        "IF(startswith(act_no, ' '), 'closed', 'sent') AS entry", *candidates_df.columns
    )
    return union_all(
        [
            decisions_df,
            union_with_source(
                {"candidate": candidates_df, "evening": sent_df}, "entry"
            ),
        ]
    )


@dataclass(frozen=True)
class SuppressionStream:
    """Suppresses morning alerts that duplicate the previous evening's.

    A run date closes once both feeds, or the ``clock``, are ``patience_days`` past it, which bounds the state
    to a few days of alerts. With a cipher, the state and the journal are encrypted.
    """

    warehouse: Warehouse
    cipher: Cipher | None = None
    patience_days: int = 1

    @property
    def journal(self) -> Table:
        """All entries, partitioned by run date. A reconciled date is marked finished until it gets new entries."""
        return self.warehouse.table(
            "streamed/suppression_journal", ["table_date", "trigger_id"]
        )

    @property
    def corrections(self) -> Table:
        """Alerts with a ``correction``: ``sent_late`` for a late candidate, ``withdrawn`` for a late evening alert."""
        return self.warehouse.table("streamed/suppression_corrections")

    @property
    def clock(self) -> HeartbeatSource:
        return HeartbeatSource(self.warehouse.checkpoints / "suppression_clock")

    @property
    def _closed(self) -> ProgressLog:
        return ProgressLog(self.journal.location / "_closed")

    def start(
        self,
        candidates_df: DataFrame,
        sent_df: DataFrame,
        trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start the query. Both inputs need ``table_date`` and ``act_no``; other candidate columns pass through."""
        if self.cipher:
            candidates_df = self.cipher.protect(candidates_df)
            sent_df = self.cipher.protect(sent_df)
        entries_df = build_journal_stream(
            candidates_df, sent_df, self.clock.ticks(), self.patience_days
        )
        return start_foreach_batch(
            entries_df, self.on_trigger, self.warehouse, "suppression", trigger
        )

    def on_trigger(self, entries_df: DataFrame, trigger_id: int) -> None:
        is_closed_by_date = dict(
            aggregate_by_key(
                entries_df,
                ["table_date"],
                is_closed="bool_or(entry IN ('sent', 'closed'))",
            ).collect()
        )
        if is_closed_by_date or not self.journal.exists():
            self.journal.progress.reopen(DateSet(is_closed_by_date))
            # Stateful streams ignore the rebalance hint, so repartition to keep each task from writing to every date.
            output_df = entries_df.repartitionByRange(
                self.warehouse.spark.sparkContext.defaultParallelism, *ACCOUNT_DAY_KEYS
            )
            output_df = mark_identifiers_encrypted(
                output_df, self.cipher and self.cipher.label
            )
            self.journal.write_partitions(
                output_df.withColumn("trigger_id", F.lit(str(trigger_id)))
            )
            self._closed.finish(
                day for day, is_closed in is_closed_by_date.items() if is_closed
            )
        self._catch_up()

    def _catch_up(self) -> None:
        """Reconcile sent alerts against all received rows, for closed dates that have new entries."""
        closed_range = DateRange(
            date.min, max(self._closed.finished(), default=date.min)
        )
        if (
            days := self.journal.progress.unfinished(self.journal.dates(closed_range))
        ) or not self.corrections.exists():
            candidates_df, evening_df, sent_df = self._entries(
                days, "candidate", "evening", "sent"
            )
            expected_df = anti_join(candidates_df, evening_df, ACCOUNT_DAY_KEYS)
            missed_df = anti_join(expected_df, sent_df, ACCOUNT_DAY_KEYS)
            withdrawn_df = anti_join(sent_df, expected_df, ACCOUNT_DAY_KEYS)
            self.corrections.write_batch(
                union_with_source(
                    {"sent_late": missed_df, "withdrawn": withdrawn_df}, "correction"
                ),
                days,
            )
            self.journal.progress.finish(days)

    def alerts(self) -> DataFrame:
        """Return the decrypted alerts for closed dates, with corrections applied."""
        corrections_df = self.corrections.read()
        retained_df = anti_join(
            *self._entries(ALL_DAYS, "sent"), corrections_df, ACCOUNT_DAY_KEYS
        )
        alerts_df = retained_df.unionByName(
            corrections_df.filter("correction = 'sent_late'").drop("correction")
        )
        return self.cipher.decrypt_columns(alerts_df) if self.cipher else alerts_df

    def _entries(self, days: Days, *entry_types: str) -> list[DataFrame]:
        entries_df = self.journal.read(days)
        return [
            entries_df.filter(F.col("entry") == entry_type).drop("entry", "trigger_id")
            for entry_type in entry_types
        ]
