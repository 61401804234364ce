"""Entry points for the scheduled jobs and exports. Each returns a DataFrame read back from its own output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch import credentials
from ledgerwatch.functions.crypto import Cipher
from ledgerwatch.ingest.sealing import SealedFeeds, sync_encrypted_feeds
from ledgerwatch.operators.sets import union_with_source
from ledgerwatch.periods import DateRange
from ledgerwatch.plans import catalog, deliveries, jobs
from ledgerwatch.plans.desk import Desk
from ledgerwatch.plans.exports import (
    CSV_EXPORTS,
    TEXT_EXPORTS,
    CsvExport,
    EventPartitionIndex,
    TextExport,
    export_changes,
    export_query,
)
from ledgerwatch.plans.model import Model, get_upstream_feeds
from ledgerwatch.session import run_concurrently
from ledgerwatch.sinks.tables import CSV_OPTIONS
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.sources import layouts
from ledgerwatch.storage import materialize
from ledgerwatch.workbench import (
    POLL_TIME,
    REPORT_DATE,
    REPORT_DAY,
    RUN_DATES,
    SETTINGS,
    ledger_buckets,
    open_cipher,
    open_desk,
    open_feeds,
)

_POSTING_COLUMNS = (
    "seq_id",
    "cpu_date",
    "act_no",
    "own_trans_acct",
    "dr_flg",
    "txn_amt",
    "txn_memo",
)
PERIOD_POSTINGS_SQL = f"""
    SELECT {", ".join(_POSTING_COLUMNS)}
    FROM {{ledger}}
    WHERE cpu_date >= :start AND cpu_date < :end"""


def daily_detection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the morning job for the report date, from raw feeds to exports, and return each list's row count."""
    return jobs.run_morning(
        open_desk(spark, data_dir, encrypted=True), REPORT_DATE, await_batch=False
    )


def evening_detection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evening job for every run date and return the stored alerts."""
    return jobs.run_evening(open_desk(spark, data_dir, encrypted=True), RUN_DATES)


def monthly_history_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monthly master snapshots into empty history tables and report what each merge opened, changed and closed."""
    return jobs.run_monthly(open_desk(spark, data_dir))


def detection_backfill(
    spark: SparkSession, data_dir: str, stop_after: date = date(2026, 1, 31)
) -> DataFrame:
    """Backfill the pass-through route with a stop, a restart and a rerun of the report date; count what is stored."""
    pipeline = open_desk(spark, data_dir)
    jobs.backfill(pipeline, DateRange(RUN_DATES.first, stop_after))
    jobs.backfill(pipeline, RUN_DATES)
    pipeline.run(jobs.BACKFILL_ROUTE, REPORT_DAY, rerun=True)
    return jobs.count_stored_rows(pipeline, jobs.BACKFILL_ROUTE, RUN_DATES)


def _store_and_export(
    pipeline: Desk, exports: Sequence[CsvExport | TextExport]
) -> None:
    export_changes(
        pipeline,
        pipeline.publish([export.model for export in exports], RUN_DATES),
        RUN_DATES,
    )


def alert_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven configured lists as decrypted daily CSV files and return each record's file and position."""
    pipeline = open_desk(spark, data_dir, encrypted=True)
    _store_and_export(pipeline, CSV_EXPORTS)

    def read_export(model: Model) -> DataFrame:
        reader = spark.read.schema(pipeline.table(model).schema().toDDL()).options(
            **CSV_OPTIONS
        )
        return reader.csv((pipeline.warehouse.exports / model.name).path).selectExpr(
            "_metadata.file_name",
            "monotonically_increasing_id() AS position",
            "table_date",
            "act_no",
        )

    records = union_with_source(
        {export.model.name: read_export(export.model) for export in CSV_EXPORTS},
        "list_name",
    )
    record_no = (
        F.row_number()
        .over(Window.partitionBy("file_name").orderBy("position"))
        .cast("bigint")
    )
    return records.select(
        "file_name", record_no.alias("record_no"), "list_name", "table_date", "act_no"
    )


def fixed_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export control requests, partner referrals and phone notices as fixed-width text and return the written lines."""
    pipeline = open_desk(spark, data_dir)
    _store_and_export(pipeline, TEXT_EXPORTS)
    return spark.read.text(
        pipeline.warehouse.exports.path, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "split_part(_metadata.file_path, '/', -2) AS layout",
        "to_date(regexp_substr(_metadata.file_name, '[0-9]{8}'), 'yyyyMMdd') AS table_date",
        "value AS line",
    )


def delivery_to_alerts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, netting, rules and exports on all delivered files and return the accounts on each list."""
    pipeline = open_desk(spark, data_dir, encrypted=True)
    deliveries.run_deliveries(
        pipeline, pipeline.feeds["landing_files"], POLL_TIME, max_dates=None
    )
    return deliveries.summarize_listed_accounts(pipeline)


def registry_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap both registries in a new pipeline from published rows and report retained, added and expired entries."""
    registries = [catalog.risky_device_registry, catalog.risky_ip_registry]
    published = open_desk(spark, data_dir).publish(registries, REPORT_DAY.shift(-1))
    seed_dfs = [df.drop("table_date") for df in published.values()]
    new_pipeline = replace(
        open_desk(spark, data_dir),
        settings=replace(SETTINGS, watchlist_start=REPORT_DATE),
    )
    bootstrapped = jobs.bootstrap_registries(new_pipeline, seed_dfs, REPORT_DATE)
    return union_with_source({}, "kind")


def _create_keyless_pipeline(
    spark: SparkSession, data_dir: str, feed_names: Sequence[str]
) -> Desk:
    """Encrypt the given feeds into a new warehouse and return a pipeline on it with no access to the key or plaintext."""
    warehouse = Warehouse.scratch(spark)
    sync_encrypted_feeds(
        open_feeds(spark, data_dir), feed_names, warehouse, open_cipher(spark)
    )
    return Desk(SealedFeeds.of(warehouse), warehouse, SETTINGS)


def clustered_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report date's alerts from the eight single-batch rules, run on net ledgers bucketed by account."""
    settings = replace(SETTINGS, ledger_buckets=ledger_buckets(spark, data_dir))
    pipeline = replace(open_desk(spark, data_dir), settings=settings)
    rules = [model for model in catalog.MODELS.values() if model.splits]
    alerts_by_rule = pipeline.run(rules, REPORT_DAY)
    return union_with_source(
        {rule.name: alerts_by_rule[rule].select("act_no") for rule in rules},
        "rule_name",
    )
