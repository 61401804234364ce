"""File ingestion pipeline: load and clean delivered files, add them to the feeds, net, apply rules and export alerts."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.crypto import mark_identifiers_encrypted
from ledgerwatch.ingest.files import DATES_PER_POLL, FileLoader
from ledgerwatch.ingest.release import ReleasedFeeds, release_batches, released_tables
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.filters import drop_missing_keys
from ledgerwatch.operators.joins import join_as_of
from ledgerwatch.operators.sets import union_with_source
from ledgerwatch.periods import DateRange, DateSet
from ledgerwatch.plans import catalog
from ledgerwatch.plans.desk import Desk
from ledgerwatch.plans.exports import export_changes
from ledgerwatch.plans.jobs import find_missing_columns
from ledgerwatch.plans.model import Model, get_upstream_feeds
from ledgerwatch.prepare.masters import (
    account_master_feed,
    get_period_starts,
    with_validity_period,
)
from ledgerwatch.prepare.profiles import account_holders, with_holder
from ledgerwatch.prepare.warnings import ACCOUNT_DAY_KEYS, warning_status, with_status
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources.schemas import MONEY_TYPE

log = logging.getLogger(__name__)

# Models to store for every date on which the given ledger feed delivered rows.
ROUTES = {
    "early_ledger": (
        catalog.early_net_ledger,
        catalog.pass_through_early,
        catalog.segment_cashout_early,
        catalog.midnight_cashout_early,
    ),
    "ledger": (
        catalog.net_ledger,
        catalog.pass_through,
        catalog.segment_cashout,
        catalog.midnight_cashout,
        catalog.round_amount_cashout,
        catalog.rapid_cashout,
        catalog.micro_reversals,
        catalog.shared_counterparties,
    ),
}


def with_deliveries(pipeline: Desk) -> Desk:
    """Return a copy of the pipeline whose feeds also include the batches loaded into its warehouse."""
    return replace(
        pipeline,
        feeds=ReleasedFeeds(
            pipeline.spark, pipeline.feeds.folder, pipeline.warehouse, pipeline.cipher
        ),
    )


def _release_deliveries(loader: FileLoader) -> None:
    run_concurrently(
        loader.warehouse.spark,
        [partial(release_batches, loader, delivery) for delivery in loader.deliveries],
    )


def run_load(
    pipeline: Desk,
    files_df: DataFrame,
    poll_time: datetime,
    days: DateRange,
    feeds: Collection[str] = (),
) -> DataFrame:
    """Load or reload the complete batches for ``days``, release them to the models, and return their load log.

    The next job that reads a changed batch recomputes everything it can affect. ``feeds`` limits which feeds are loaded.
    """
    deliveries = [
        delivery
        for delivery in pipeline.settings.deliveries
        if not feeds or delivery.feed in feeds
    ]
    if unknown_feeds := set(feeds).difference(delivery.feed for delivery in deliveries):
        raise ValueError(f"No delivery is declared for {sorted(unknown_feeds)}.")
    loader = FileLoader(pipeline.warehouse, pipeline.cipher, deliveries)
    loader.load(files_df, poll_time, days)
    _release_deliveries(loader)
    return loader.log.read(days)


def get_delivered_dates(pipeline: Desk, feed: str) -> DateSet:
    """Return the run dates for which a feed has rows loaded from files."""
    tables = released_tables(pipeline.warehouse, feed)
    run_dates = pipeline.lifetime(catalog.pass_through)
    return DateSet(
        day for table in tables for day in table.dates(run_dates) if table.has_rows(day)
    )


def _report_skipped_rules(pipeline: Desk, days: DateSet) -> None:
    missing_columns = find_missing_columns(
        catalog.MORNING_LISTS, pipeline.settings.deliveries
    )
    report_table = pipeline.warehouse.table("skipped_rules")
    if missing_columns and (days := report_table.progress.unfinished(days)):
        log.warning(
            "For %s, these rules lack columns that were not delivered: %s",
            days,
            missing_columns,
        )
        entries = [
            F.struct(F.lit(rule), F.lit(column))
            for rule, columns in missing_columns.items()
            for column in columns
        ]
        dates_df = pipeline.spark.range(1).select(F.explode(F.lit(sorted(days))))
        report_df = dates_df.select("*", F.inline(F.array(*entries))).toDF(
            "table_date", "rule_name", "missing_column"
        )
        report_table.write_batch(report_df, days)
        report_table.progress.finish(days)


def run_deliveries(
    pipeline: Desk,
    files_df: DataFrame,
    poll_time: datetime,
    max_dates: int | None = DATES_PER_POLL,
) -> dict[Model, DataFrame]:
    """Run one poll, processing each feed's oldest ``max_dates`` new dates end to end. Return the ``ROUTES`` outputs.

    A late-arriving batch also updates dates that were already processed, and a poll with no new data is a no-op.
    Rules that cannot run on the delivered columns are logged and recorded in ``skipped_rules``.
    """
    pipeline, loader = with_deliveries(pipeline), FileLoader(
        pipeline.warehouse, pipeline.cipher, pipeline.settings.deliveries
    )
    loader.load_new(files_df, poll_time, max_dates)
    _release_deliveries(loader)
    delivered_dates = {feed: get_delivered_dates(pipeline, feed) for feed in ROUTES}
    targets = {
        model: delivered_dates[feed]
        for feed, models in ROUTES.items()
        for model in models
    }
    pipeline.store(targets, pipeline.notice_changes(get_upstream_feeds(targets)))
    for feed, models in ROUTES.items():
        export_changes(pipeline, models, delivered_dates[feed])
    _report_skipped_rules(pipeline, delivered_dates["ledger"])
    return {model: pipeline.read(model, days) for model, days in targets.items()}


def summarize_listed_accounts(pipeline: Desk) -> DataFrame:
    """Return row count and netted amount per list, delivered date and account, with as-of master data and warning status."""
    feeds = pipeline.inputs
    keys = ["list_name", *ACCOUNT_DAY_KEYS]
    delivered_dates = {feed: get_delivered_dates(pipeline, feed) for feed in ROUTES}
    outputs = {
        model: pipeline.table(model).read(delivered_dates[feed])
        for feed, models in ROUTES.items()
        for model in models
    }
    days = DateRange.spanning(
        day for dates in delivered_dates.values() for day in dates
    )

    def select_amounts(model: Model) -> DataFrame:
        amount = "coalesce(txn_amt, 0)" if model.batches_of else "NULL"
        return (
            outputs[model]
            .withColumnRenamed("counterparty", "act_no")
            .selectExpr(*ACCOUNT_DAY_KEYS, f"{amount} AS amount")
        )

    df = drop_missing_keys(
        union_with_source(
            {model.name: select_amounts(model) for model in outputs}, "list_name"
        ),
        "act_no",
    )
    totals_df = aggregate_by_key(
        df,
        keys,
        row_count="count(*)",
        amount_total=f"CAST(sum(amount) AS {MONEY_TYPE})",
    )
    master = account_master_feed(feeds["account_master"])
    starts = get_period_starts(days, master)
    enriched_df = join_as_of(
        totals_df,
        with_validity_period(master.at(starts, "status_pba_code"), starts),
        "act_no",
        how="left",
    )
    enriched_df = with_holder(
        enriched_df,
        account_holders(feeds["account_master"], feeds["customer_master"], days),
        "left",
    )
    enriched_df = with_status(
        enriched_df, warning_status(feeds["warning_flags"], days), "status"
    )
    report_df = enriched_df.selectExpr(
        *totals_df.columns, "status_pba_code AS master_status", "ocup_code", "status"
    )
    return pipeline.shown(mark_identifiers_encrypted(report_df, feeds.key("ledger")))
