"""Predefined streaming queries. Each replays stored tables through a job, restarting it for every delivery."""

from __future__ import annotations

from datetime import datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.ingest.files import FileLoader
from ledgerwatch.periods import DateRange, add_days
from ledgerwatch.prepare.netting import net_reversals
from ledgerwatch.prepare.warnings import warning_status
from ledgerwatch.rules.same_day import find_drained_accounts
from ledgerwatch.session import run_concurrently
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.sources.feeds import DataFrameFeeds
from ledgerwatch.storage import materialize
from ledgerwatch.streaming.arrivals import LandingStream
from ledgerwatch.streaming.ledgers import NetLedgerStream, PassThroughStream
from ledgerwatch.streaming.pairs import CashoutPairStream
from ledgerwatch.streaming.screening import BlacklistScreen
from ledgerwatch.streaming.settling import StableBatchStream
from ledgerwatch.streaming.suppression import ALERT_SCHEMAS, SuppressionStream
from ledgerwatch.streaming.triggers import replay
from ledgerwatch.workbench import (
    POLL_TIME,
    REPORT_DATE,
    RUN_DATES,
    open_cipher,
    open_feeds,
)

NUM_DELIVERIES = 3

_BATCH_ORDER_EXPR = "unix_date(table_date)"


def _time_order_expr(column: str) -> str:
    return f"CAST({column} - TIMESTAMP_NTZ'0001-01-01' AS BIGINT)"


def landing_ingest_stream(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Load each feed's batches exactly once as their files arrive; return each batch's status and line counts."""
    job = LandingStream(
        FileLoader(Warehouse.scratch(spark), open_cipher(spark)), POLL_TIME
    )
    replay(
        open_feeds(spark, data_dir),
        ["landing_files"],
        _time_order_expr("modified_at"),
        job.start,
        deliveries,
    )
    return job.outcomes()


def notice_stable_batches_stream(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Release each daily batch of notices once its row count is stable; return its first-seen and release times."""
    job = StableBatchStream(Warehouse.scratch(spark))
    feeds = open_feeds(spark, data_dir)
    last_inserted_at = (
        feeds["alert_notices"].selectExpr("max(inserted_at)").first()[0] or POLL_TIME
    )
    advance_watermark = partial(job.clock.tick, last_inserted_at + timedelta(days=1))
    replay(
        feeds,
        ["alert_notices"],
        _time_order_expr("inserted_at"),
        job.start,
        deliveries,
        advance_watermark,
    )
    return job.released.read()


def net_ledger_stream(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Build the net ledger from batches as they arrive; return the stored postings."""
    job = NetLedgerStream(Warehouse.scratch(spark))
    replay(
        open_feeds(spark, data_dir),
        ["ledger"],
        _BATCH_ORDER_EXPR,
        job.start,
        deliveries,
    )
    return job.table.read().select(
        "seq_id",
        "table_date",
        "cpu_date",
        "ts",
        "act_no",
        "dr_flg",
        "txn_amt",
        "ps_bal",
    )


def pass_through_stream(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Raise evening and morning pass-through alerts as batches arrive, none of them twice."""
    job = PassThroughStream(Warehouse.scratch(spark))
    replay(
        open_feeds(spark, data_dir),
        ["ledger", "early_ledger"],
        _BATCH_ORDER_EXPR,
        job.start,
        deliveries,
    )
    return job.alerts()


def cashout_pairs_stream(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Find deposits withdrawn by ATM within twenty minutes in the streaming evening feed."""
    job = CashoutPairStream(Warehouse.scratch(spark))
    replay(
        open_feeds(spark, data_dir), ["early_ledger"], "seq_id", job.start, deliveries
    )
    return job.table.read()


def live_suppression_stream(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Join live feeds of the morning's and the evening's pass-through hits; return the morning's that were sent."""
    feeds = open_feeds(spark, data_dir)
    job = SuppressionStream(Warehouse.scratch(spark))

    def compute_hits(feed: str) -> DataFrame:
        return materialize(
            find_drained_accounts(net_reversals(feeds[feed], RUN_DATES), RUN_DATES),
            "hits",
        )

    hits_by_feed = dict(
        zip(
            ALERT_SCHEMAS,
            run_concurrently(
                spark,
                [
                    partial(compute_hits, "ledger"),
                    partial(compute_hits, "early_ledger"),
                ],
            ),
        )
    )
    advance_watermark = partial(
        job.clock.tick,
        datetime.combine(add_days(RUN_DATES.last, job.patience_days), time()),
    )
    replay(
        DataFrameFeeds(spark, data_dir, hits_by_feed),
        list(hits_by_feed),
        _BATCH_ORDER_EXPR,
        job.start,
        deliveries,
        advance_watermark,
    )
    return job.alerts()
