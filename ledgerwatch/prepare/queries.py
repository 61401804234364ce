"""Query entry points for the prepared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators.sets import union_all
from ledgerwatch.periods import ALL_DAYS
from ledgerwatch.plans import catalog
from ledgerwatch.prepare import flows, logins, masters, netting, profiles, warnings
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.workbench import (
    REPORT_DATE,
    REPORT_DAY,
    build_clustered_net_ledger,
    open_feeds,
    publish_model,
)

_NET_COLUMNS = "seq_id table_date cpu_date ts act_no func_code dr_flg txn_amt ps_bal txn_name".split()


def _materialize_net_ledger(
    spark: SparkSession, data_dir: str, feed_name: str, name: str
) -> DataFrame:
    table = Warehouse.scratch(spark).table(name)
    table.upsert(
        netting.net_reversals(open_feeds(spark, data_dir)[feed_name]),
        ALL_DAYS,
        ["seq_id"],
    )
    return table.read().select(*_NET_COLUMNS)


def net_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full feed without reversals and the postings they cancel, partitioned by load date."""
    return _materialize_net_ledger(spark, data_dir, "ledger", "net_ledger")


def early_net_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evening feed, netted independently of the full feed and partitioned by load date."""
    return _materialize_net_ledger(spark, data_dir, "early_ledger", "early_net_ledger")


def reversal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit report of each reversal and its original posting, including unmatched reversals."""
    return netting.match_reversals(open_feeds(spark, data_dir)["ledger"])


def daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's balance per run date, with the day-over-day percent change."""
    return publish_model(spark, data_dir, catalog.daily_balances)


def account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account as of the report date, with its status and its holder's age and segments."""
    feeds = open_feeds(spark, data_dir)
    holders = profiles.account_holders(
        feeds["account_master"], feeds["customer_master"], REPORT_DAY
    )
    return profiles.build_account_profile(
        holders,
        warnings.warning_status(feeds["warning_flags"], REPORT_DAY),
        REPORT_DATE,
    )


def warning_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flagged account and day, indicating whether its warning mark is still active."""
    return warnings.warning_status(open_feeds(spark, data_dir)["warning_flags"])


def resolved_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app and web logins, each resolved to an account as of the report date."""
    feeds = open_feeds(spark, data_dir)
    return logins.resolve_logins(
        feeds["channel_log"], feeds["account_master"], REPORT_DATE
    )


def account_day_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inflow, withdrawal, timing and balance metrics per account and batch."""
    return flows.account_day_flows(
        netting.net_reversals(open_feeds(spark, data_dir)["ledger"])
    )


def clustered_day_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics from a net ledger bucketed by account, shuffling only the skewed accounts' aggregates."""
    return union_all(
        map(flows.account_day_flows, build_clustered_net_ledger(spark, data_dir))
    )
