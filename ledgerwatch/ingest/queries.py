"""Predefined ingestion queries. Each runs a load job against a scratch warehouse and returns the stored result."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import credentials
from ledgerwatch.functions.crypto import SenderCipher
from ledgerwatch.ingest import cleaning
from ledgerwatch.ingest.files import FileLoader, poll_drop_folder
from ledgerwatch.ingest.notices import NoticeSync
from ledgerwatch.operators.aggregates import count_where, aggregate_by_key
from ledgerwatch.operators.sets import union_with_source
from ledgerwatch.plans.catalog import MORNING_LISTS
from ledgerwatch.plans.model import get_upstream_feeds
from ledgerwatch.session import run_concurrently
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.sources import landing, layouts
from ledgerwatch.sources.batches import UNDATED, Manifest, aggregate_batch_stats
from ledgerwatch.sources.database import count_pending_rows
from ledgerwatch.sources.layouts import DeliverySpec
from ledgerwatch.workbench import POLL_TIME, REPORT_DATE, open_cipher, open_feeds


def _load_deliveries(
    spark: SparkSession, data_dir: str, *deliveries: DeliverySpec
) -> dict[str, DataFrame]:
    cipher = (
        open_cipher(spark)
        if any(delivery.layout.secrets for delivery in deliveries)
        else None
    )
    loader = FileLoader(Warehouse.scratch(spark), cipher, deliveries)
    files = open_feeds(spark, data_dir).having(
        "landing_files", "feed", [delivery.feed for delivery in deliveries]
    )
    loader.load(files, POLL_TIME)
    return {delivery.feed: loader.read(delivery) for delivery in deliveries}


def ledger_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nightly and evening ledger archives, with account numbers encrypted; return them decrypted."""
    postings = union_with_source(
        _load_deliveries(spark, data_dir, layouts.LEDGER, layouts.EARLY_LEDGER), "feed"
    )
    return postings.select(
        "path", "line_no", "site", "feed", "table_date", *layouts.POSTING_LAYOUT.names
    )


def account_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each monthly account master whose eight archives are all present and readable."""
    return _load_deliveries(spark, data_dir, layouts.ACCOUNT_MASTER)["account_master"]


def customer_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each monthly customer master whose fifteen archives are all present and readable."""
    return _load_deliveries(spark, data_dir, layouts.CUSTOMER_MASTER)["customer_master"]


def warning_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the plain-text, pipe-delimited daily warning files."""
    return _load_deliveries(spark, data_dir, layouts.WARNING_FLAGS)["warning_flags"]


def landing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the drop folder without opening any file, and report each batch's readiness and missing files."""
    files = open_feeds(spark, data_dir)["landing_files"]
    return poll_drop_folder(files, Warehouse.scratch(spark), POLL_TIME).drop("is_new")


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected line or archive in the ready batches, with its reject reason."""
    loader = FileLoader(Warehouse.scratch(spark), open_cipher(spark))
    loader.validate(open_feeds(spark, data_dir)["landing_files"], POLL_TIME)
    return loader.read_rejects().drop("record")


def notice_database_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all daily batches of alert notices, re-encrypted with our key; return them decrypted."""
    sender_cipher = SenderCipher(spark, credentials.get_notice_sender_key())
    sync = NoticeSync(Warehouse.scratch(spark), sender_cipher, open_cipher(spark))
    sync.run(open_feeds(spark, data_dir)["alert_notices"])
    return sync.read()


def notice_batch_counts(
    spark: SparkSession,
    data_dir: str,
    daily_watermark: str = "20260125",
    monthly_watermark: str = "202512",
) -> DataFrame:
    """Count the pending notices per day and per month after the last synced batch."""
    return count_pending_rows(
        open_feeds(spark, data_dir)["alert_notices"],
        "notify_date",
        daily_watermark,
        monthly_watermark,
    )


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate files in the drop folder that the loads ignore even though their content differs."""
    return landing.find_conflicting_copies(
        landing.filter_stable_files(
            open_feeds(spark, data_dir)["landing_files"], POLL_TIME
        )
    )


def archive_restore_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account masters, then restore each batch from its archive copy and compare it with the table."""
    loader = FileLoader(
        Warehouse.scratch(spark), open_cipher(spark), [layouts.ACCOUNT_MASTER]
    )
    loader.load(
        open_feeds(spark, data_dir).having("landing_files", "feed", ["account_master"]),
        POLL_TIME,
    )
    return loader.check_archive(layouts.ACCOUNT_MASTER)


def configured_ingest_run(
    spark: SparkSession, data_dir: str, late_password_feed: str = "ledger"
) -> DataFrame:
    """Load with cleaning steps in two polls, the first missing one feed's password; return per-batch load metrics."""
    posting_steps = (cleaning.drop_without_account, cleaning.date_undated_postings)
    steps_by_feed = {
        "ledger": posting_steps,
        "early_ledger": posting_steps,
        "account_master": (cleaning.drop_closed_accounts,),
    }
    deliveries = [
        replace(delivery, cleaning=steps_by_feed.get(delivery.feed, ()))
        for delivery in layouts.DELIVERIES
    ]
    loader = FileLoader(Warehouse.scratch(spark), open_cipher(spark), deliveries)

    def get_first_poll_password(feed: str) -> str:
        if feed == late_password_feed:
            raise credentials.MissingSecretError(
                "Its password has not been issued yet."
            )
        return credentials.archive_password(feed)

    for poll_loader in (replace(loader, password_of=get_first_poll_password), loader):
        poll_loader.load_new(
            open_feeds(spark, data_dir)["landing_files"], POLL_TIME, max_dates=None
        )
    metric_cols = (
        "rows_read",
        "rows_rejected",
        "rows_dropped",
        "rows_loaded",
        "amount_total",
        "last_dated",
    )
    processed_batches = loader.log.read().filter("outcome <> 'held_back'")
    return processed_batches.selectExpr(
        *landing.BATCH_KEYS,
        "IF(outcome = 'loaded', poll, NULL) AS loaded_in",
        *metric_cols,
    )


def feed_batch_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and event date range of every batch in the models' feeds, from the file manifests."""
    feeds = open_feeds(spark, data_dir)
    manifests = Warehouse.scratch(spark).manifests

    def get_batch_stats(feed_name: str) -> DataFrame:
        return aggregate_batch_stats(
            Manifest(manifests / feed_name, feed_name).shares(
                feeds.file_sets(feed_name)
            )
        )

    feed_names = get_upstream_feeds(MORNING_LISTS)
    batch_stats = run_concurrently(
        spark, [partial(get_batch_stats, feed_name) for feed_name in feed_names]
    )
    return union_with_source(dict(zip(feed_names, batch_stats)), "feed").selectExpr(
        "feed",
        "section AS list_name",
        f"nullif(table_date, DATE'{UNDATED}') AS table_date",
        "row_count",
        "array_min(event_dates) AS first_dated",
        "array_max(event_dates) AS last_dated",
    )
