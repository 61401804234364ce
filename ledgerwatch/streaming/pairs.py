"""Streaming detection of deposit and withdrawal pairs in the evening feed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.crypto import Cipher
from ledgerwatch.operators.aggregates import collect_distinct_dates
from ledgerwatch.operators.joins import anti_join, semi_join
from ledgerwatch.periods import DateRange
from ledgerwatch.prepare.flows import filter_by_load_date
from ledgerwatch.prepare.netting import is_reversal, with_posting_time
from ledgerwatch.prepare.warnings import ACCOUNT_DAY_KEYS
from ledgerwatch.rules.pairs import (
    cashout_pairs,
    filter_large_transactions,
    exclude_payouts,
)
from ledgerwatch.sinks.tables import Table
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.streaming.triggers import AVAILABLE_NOW_TRIGGER, start_foreach_batch


@dataclass(frozen=True)
class CashoutPairStream:
    """Incrementally updates each daily batch's cash-out pairs, regardless of micro-batch boundaries.

    A late row can fall between the deposit and withdrawal of an existing pair, so the output is not append-only.
    Instead, transactions are stored and pairs are recomputed for the accounts in each micro-batch.
    With a cipher, both tables are encrypted.
    """

    warehouse: Warehouse
    cipher: Cipher | None = None

    @property
    def table(self) -> Table:
        return self.warehouse.table("streamed/cashout_pairs")

    def start(
        self,
        early_ledger_df: DataFrame,
        trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        return start_foreach_batch(
            early_ledger_df, self.on_trigger, self.warehouse, "cashout_pairs", trigger
        )

    def on_trigger(self, postings_df: DataFrame, trigger_id: int) -> None:
        days = DateRange.spanning(collect_distinct_dates(postings_df))
        new_txns_df = filter_large_transactions(
            exclude_payouts(
                filter_by_load_date(
                    with_posting_time(postings_df.filter(~is_reversal())), days
                )
            )
        )
        if self.cipher:
            new_txns_df = self.cipher.protect(new_txns_df)
        new_txns_df = new_txns_df.withColumn("trigger_id", F.lit(str(trigger_id)))
        txns_table = self.warehouse.table(
            "state/cashout_pairs/movements", ["table_date", "trigger_id"]
        )
        txns_table.write_partitions(new_txns_df.hint("rebalance", "table_date"))

        pairs_df = cashout_pairs(
            semi_join(txns_table.read(days), new_txns_df, ACCOUNT_DAY_KEYS)
        )
        if self.table.dates(days):
            pairs_df = pairs_df.unionByName(
                anti_join(self.table.read(days), new_txns_df, ACCOUNT_DAY_KEYS)
            )
        self.table.write_batch(pairs_df, days)
