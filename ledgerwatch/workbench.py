"""Shared setup for the predefined queries, each of which is a function of ``(spark, data_dir)``.

The queries cover a fixed date range and write to a temporary warehouse scoped to the Spark
application. For other dates or a persistent warehouse, use ``Desk`` or the CLI.
"""

from __future__ import annotations

import math
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import credentials
from ledgerwatch.functions.crypto import Cipher
from ledgerwatch.periods import ALL_DAYS, DateRange
from ledgerwatch.plans.desk import Desk
from ledgerwatch.plans.model import Model
from ledgerwatch.prepare.netting import net_reversals
from ledgerwatch.session import tune_session_for_feeds
from ledgerwatch.settings import Settings
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.sources.feeds import Feeds
from ledgerwatch.storage import Location

RUN_DATES = DateRange(date(2025, 11, 1), date(2026, 2, 22))
REPORT_DATE = date(2026, 2, 20)
REPORT_DAY = DateRange.day(REPORT_DATE)
WATCHLIST_DATES = DateRange(date(2026, 2, 18), REPORT_DATE)
POLL_TIME = datetime(2026, 3, 3, 6)
SETTINGS = Settings(
    history_start=RUN_DATES.first, watchlist_start=WATCHLIST_DATES.first
)
LEDGER_BYTES_PER_BUCKET = 24 << 20


def open_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(tune_session_for_feeds(spark), data_dir)


def open_cipher(spark: SparkSession) -> Cipher:
    return Cipher(spark, credentials.get_storage_key())


def open_desk(spark: SparkSession, data_dir: str, *, encrypted: bool = False) -> Desk:
    cipher = open_cipher(spark) if encrypted else None
    return Desk(open_feeds(spark, data_dir), Warehouse.scratch(spark), SETTINGS, cipher)


def ledger_buckets(spark: SparkSession, data_dir: str) -> int:
    """Return the bucket count, which scales with ledger size because one task sorts all dates in a bucket.

    A small ledger gets one bucket per two cores, leaving the remaining cores for skewed accounts.
    """
    size_bytes = Location(spark, open_feeds(spark, data_dir).path("ledger")).size()
    return max(
        (spark.sparkContext.defaultParallelism + 1) // 2,
        math.ceil(size_bytes / LEDGER_BYTES_PER_BUCKET),
    )


def build_clustered_net_ledger(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Write the full net ledger clustered by account and return the table's parts."""
    table = Warehouse.scratch(spark).clustered(
        "net_ledger", ledger_buckets(spark, data_dir)
    )
    table.write_batch(net_reversals(open_feeds(spark, data_dir)["ledger"]), ALL_DAYS)
    return table.parts()


def publish_model(
    spark: SparkSession, data_dir: str, model: Model, days: DateRange = RUN_DATES
) -> DataFrame:
    """Write a model's output by run date and return the stored rows."""
    return open_desk(spark, data_dir).publish([model], days)[model]


def publish_report(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    """Write a model's output for the report date and return the stored rows without ``table_date``."""
    return publish_model(spark, data_dir, model, REPORT_DAY).drop("table_date")


def preview_model(
    spark: SparkSession, data_dir: str, model: Model, days: DateRange = RUN_DATES
) -> DataFrame:
    """Compute a model without storing it."""
    return open_desk(spark, data_dir).preview([model], days)[model]
