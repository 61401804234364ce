"""Netting and pass-through alerts on streams of ledger rows, however triggers cut or reorder the batches.

Arrivals are kept by date, and each trigger nets again the dates that it can affect. Every write replaces whole
partitions, so a trigger that Spark repeats changes nothing, and no account's rows gather in a state store.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.crypto import Cipher
from ledgerwatch.operators.filters import filter_by_dates
from ledgerwatch.operators.sets import union_all, union_with_source
from ledgerwatch.periods import DateRange, DateSet, add_days
from ledgerwatch.prepare.netting import LOOKBACK_DAYS, net_reversals
from ledgerwatch.rules.same_day import (
    PASS_THROUGH_METRICS,
    pass_through,
    pass_through_early,
)
from ledgerwatch.session import run_concurrently
from ledgerwatch.sinks.tables import Table
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.streaming.triggers import AVAILABLE_NOW_TRIGGER, start_foreach_batch


def _store_arrivals(df: DataFrame, trigger_id: int, arrivals: Table) -> DateSet:
    """Store a micro-batch and return its dates, plus later stored dates whose reversals may match its rows.

    An ``Observation`` collects the dates during the write, so the input is scanned once and needs no caching.
    """
    observation = Observation()
    rebalanced_df = df.withColumn("trigger_id", F.lit(str(trigger_id))).hint(
        "rebalance", "table_date"
    )
    arrivals.write_partitions(
        rebalanced_df.observe(
            observation,
            F.collect_set(F.col("table_date").cast("string")).alias("dates"),
        )
    )
    dates = [date.fromisoformat(day) for day in observation.get["dates"]]
    return DateSet(
        arrivals.dates(
            DateSet(
                add_days(day, lag) for day in dates for lag in range(LOOKBACK_DAYS + 1)
            )
        )
    )


def _compute_net_ledger(arrivals: Table, days: DateSet) -> DataFrame:
    lookback_dates = DateSet(
        lookback_date
        for day in days
        for lookback_date in DateRange.trailing(day, LOOKBACK_DAYS)
    )
    return filter_by_dates(
        net_reversals(arrivals.read(lookback_dates).drop("trigger_id"), days.span), days
    )


def _get_arrivals_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(f"state/{name}", ["table_date", "trigger_id"])


@dataclass(frozen=True)
class NetLedgerStream:
    """Incrementally updates the net ledger table. With a cipher, data is encrypted before it is netted or stored."""

    warehouse: Warehouse
    cipher: Cipher | None = None
    name: str = "streamed/net_ledger"

    @property
    def table(self) -> Table:
        return self.warehouse.table(self.name)

    def start(
        self,
        ledger_df: DataFrame,
        trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        return start_foreach_batch(
            ledger_df, self.on_trigger, self.warehouse, self.name, trigger, cache=False
        )

    def on_trigger(self, batch_df: DataFrame, trigger_id: int) -> None:
        arrivals = _get_arrivals_table(self.warehouse, f"{self.name}/arrivals")
        days = _store_arrivals(
            self.cipher.protect(batch_df) if self.cipher else batch_df,
            trigger_id,
            arrivals,
        )
        net_df = _compute_net_ledger(arrivals, days)
        if self.table.dates(days):
            # Overwrite because later rows can cancel stored postings, which an upsert would not delete.
            self.table.write_batch(net_df, days)
        else:
            self.table.upsert(net_df, days, ["seq_id"])


@dataclass(frozen=True)
class PassThroughStream:
    """Raises pass-through alerts from both feeds, and revises them when more rows of their batches come.

    With a cipher, the kept arrivals and the alerts hold only ciphertext.
    """

    warehouse: Warehouse
    cipher: Cipher | None = None

    @property
    def evening(self) -> Table:
        return self.warehouse.table("streamed/pass_through_early")

    @property
    def morning(self) -> Table:
        return self.warehouse.table("streamed/pass_through")

    def start(
        self,
        ledger_df: DataFrame,
        early_ledger_df: DataFrame,
        trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        combined_df = union_with_source(
            {"ledger": ledger_df, "early_ledger": early_ledger_df}, "feed"
        )
        return start_foreach_batch(
            combined_df,
            self.on_trigger,
            self.warehouse,
            "pass_through",
            trigger,
            cache=False,
        )

    def on_trigger(self, batch_df: DataFrame, trigger_id: int) -> None:
        """Recompute alerts, writing evening alerts first so that suppression includes those from this micro-batch."""
        tables = {
            feed: _get_arrivals_table(self.warehouse, f"pass_through/{feed}")
            for feed in ("early_ledger", "ledger")
        }

        def store_feed(feed: str) -> DateSet:
            feed_df = batch_df.filter(F.col("feed") == feed).drop("feed")
            return _store_arrivals(
                self.cipher.protect(feed_df) if self.cipher else feed_df,
                trigger_id,
                tables[feed],
            )

        spark = self.warehouse.spark
        evening_days, morning_days = run_concurrently(
            spark, [partial(store_feed, feed) for feed in tables]
        )
        morning_days = DateSet(
            [
                *morning_days,
                *tables["ledger"].dates(
                    DateSet(add_days(day, 1) for day in evening_days)
                ),
            ]
        )
        netting_tasks = [
            partial(_compute_net_ledger, table, days)
            for table, days in zip(tables.values(), (evening_days, morning_days))
        ]
        early_net_df, net_df = run_concurrently(spark, netting_tasks)
        self.evening.write_batch(
            pass_through_early(early_net_df, evening_days.span), evening_days
        )
        sent_df = self.evening.read(morning_days.span.shift(-1))
        self.morning.write_batch(
            pass_through(net_df, sent_df, morning_days.span), morning_days
        )

    def alerts(self) -> DataFrame:
        alerts_df = union_all([self.evening.read(), self.morning.read()])
        return alerts_df.select("table_date", "act_no", "remark", *PASS_THROUGH_METRICS)
