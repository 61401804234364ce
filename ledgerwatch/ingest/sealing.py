"""Encrypted ("sealed") feeds: warehouse copies on which every model can run without the encryption key.

This is the last step before reporting that sees plaintext identifiers. It encrypts every account number and
customer id, and stores alongside them the few derived attributes (traits) that the models need.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.crypto import Cipher, require_common_key
from ledgerwatch.functions.text import flag, is_in
from ledgerwatch.functions.traits import get_trait, with_account_order
from ledgerwatch.periods import DateRange, DateSet, add_days
from ledgerwatch.session import run_concurrently
from ledgerwatch.sinks.tables import Table, can_write_without_shuffle
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.sources.batches import UNDATED, Batch, Batches, BatchCheckpoint
from ledgerwatch.sources.feeds import Feeds
from ledgerwatch.sources.schemas import UNDATED_LISTS
from ledgerwatch.storage import Location

_FORMAT_TRAITS = {
    "ledger": "counterparty_branch",
    "account_master": "id_well_formed",
    "account_changes": "act_full_length",
}
# Account numbers break ties between a customer's accounts, and between a day's flagged accounts.
_ACCOUNT_ORDER_PARTITION_KEYS = {
    "account_master": ("table_date", "id"),
    "warning_flags": ("table_date",),
}

# These feeds are partitioned by batch date. The others are narrow, and are partitioned by week to avoid small files.
_LARGE_FEEDS = ("ledger", "early_ledger", "account_master", "customer_master")


@dataclass(frozen=True)
class SealedFeeds(Feeds):
    """The encrypted feeds of the warehouse in ``folder``. Each is stored trimmed, with its own batch checkpoint."""

    @classmethod
    def of(cls, warehouse: Warehouse) -> SealedFeeds:
        return cls(warehouse.spark, warehouse.root.path)

    def path(self, name: str) -> str:
        return f"{self.folder}/sealed/{name}"

    def table(self, name: str) -> Table:
        return Table(
            Location(self.spark, self.path(name)),
            ["table_date" if name in _LARGE_FEEDS else "load_week"],
        )

    def record(self, name: str) -> BatchCheckpoint:
        return BatchCheckpoint(self.table(name).location / "_batches.json")

    def as_stored(self, name: str) -> DataFrame:
        return self.table(name).read().drop("load_week")

    def __getitem__(self, name: str) -> DataFrame:
        df = self.as_stored(name)
        if name == "lookup_lists":
            return df.withColumn("entry", F.coalesce("listed_act", "entry")).drop(
                "listed_act"
            )
        return df

    def key(self, name: str) -> str | None:
        if not self.table(name).exists():
            raise ValueError(
                f"The feed {name} has not been sealed into {self.folder} yet."
            )
        return self.table(name).key()

    def batches(self, name: str, manifests: Location) -> Batches:
        """Return the checkpointed batches. Checksums cover the plaintext rows, so key rotation does not change them."""
        return self.record(name).read()


def _with_traits(df: DataFrame, name: str) -> DataFrame:
    """Add traits to a plaintext feed before encryption. Account numbers in lookup lists move to a separate column."""
    if name in _FORMAT_TRAITS:
        df = df.withColumn(_FORMAT_TRAITS[name], get_trait(df, _FORMAT_TRAITS[name]))
    if name in _ACCOUNT_ORDER_PARTITION_KEYS:
        df = with_account_order(df, _ACCOUNT_ORDER_PARTITION_KEYS[name])
    if name == "lookup_lists":
        is_plaintext = flag(is_in("list_name", UNDATED_LISTS))
        entry = F.col("entry")
        df = df.withColumns(
            {
                "entry": F.when(is_plaintext, entry),
                "listed_act": F.when(~is_plaintext, entry),
            }
        )
    return df


def _write_weekly_partitions(
    table: Table, df: DataFrame, name: str, days: Iterable[date], cipher: Cipher
) -> None:
    week_starts = DateSet(add_days(day, -day.weekday()) for day in days)
    full_week_dates = DateSet(
        day
        for week_start in week_starts
        for day in DateRange(week_start, add_days(week_start, 6))
    )
    affected_df = _with_traits(
        df.filter(full_week_dates.holds("table_date") | F.col("table_date").isNull()),
        name,
    )
    weekly_df = affected_df.withColumn(
        "load_week", F.expr(f"trunc(coalesce(table_date, DATE'{UNDATED}'), 'week')")
    )
    table.write_batch(
        weekly_df,
        week_starts,
        lambda output_df: cipher.protect(
            output_df.sortWithinPartitions("load_week", "table_date")
        ),
    )


def _sync_encrypted_feed(
    feeds: Feeds, name: str, warehouse: Warehouse, cipher: Cipher
) -> Batches:
    encrypted_feeds = SealedFeeds.of(warehouse)
    table = encrypted_feeds.table(name)
    checkpoint = encrypted_feeds.record(name)
    if table.exists():
        require_common_key({f"sealed/{name}": table.key(), "this job": cipher.label})
    checkpointed_batches = checkpoint.read()
    current_batches = feeds.batches(name, warehouse.manifests)
    changed_dates = DateSet(
        batch.day for batch in checkpointed_batches ^ current_batches
    )
    if changed_dates or not table.exists():
        # Mark these dates as in progress, so that an interrupted write is never treated as up to date.
        checkpoint.write(
            checkpointed_batches
            | {Batch(day, "", "being written", frozenset()) for day in changed_dates}
        )
        if name in _LARGE_FEEDS:
            df = feeds[name]
            by_date = (
                name not in _ACCOUNT_ORDER_PARTITION_KEYS
                and can_write_without_shuffle(df, changed_dates)
            )
            table.write_batch(
                _with_traits(df, name), changed_dates, cipher.protect, by_date=by_date
            )
        else:
            _write_weekly_partitions(table, feeds[name], name, changed_dates, cipher)
        checkpoint.write(current_batches)
    return current_batches


def sync_encrypted_feeds(
    feeds: Feeds, names: Iterable[str], warehouse: Warehouse, cipher: Cipher
) -> dict[str, Batches]:
    """Incrementally update the encrypted copies of the named plaintext feeds, and return their batches.

    Only partitions with a new, changed or deleted batch are written. Raises if an existing copy uses a different key.
    """
    sync_tasks = {
        name: partial(_sync_encrypted_feed, feeds, name, warehouse, cipher)
        for name in names
    }
    return dict(zip(sync_tasks, run_concurrently(feeds.spark, sync_tasks.values())))
