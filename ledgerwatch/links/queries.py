"""Link analysis entry points. Each writes its result for the report date, or for a range of run dates, and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.links import counterparties
from ledgerwatch.operators.filters import filter_by_dates
from ledgerwatch.plans import catalog
from ledgerwatch.prepare.netting import net_reversals
from ledgerwatch.prepare.warnings import warning_status
from ledgerwatch.workbench import (
    REPORT_DAY,
    WATCHLIST_DATES,
    open_feeds,
    preview_model,
    publish_model,
    publish_report,
)


def _get_report_day_snapshot(registry: DataFrame) -> DataFrame:
    return filter_by_dates(registry, REPORT_DAY).drop("table_date")


def first_hop_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts one transfer away from several warned or controlled accounts, with their account holders."""
    return publish_report(spark, data_dir, catalog.first_hop_counterparties)


def shared_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts at this bank that transacted with two or more marked accounts within 180 days."""
    return publish_report(spark, data_dir, catalog.shared_counterparties)


def designated_payee_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that registered a marked account as a payee, or were registered by one, within 180 days."""
    return publish_report(spark, data_dir, catalog.designated_payee_links)


def warned_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 90 days of postings for every account warned the day before each run date."""
    return publish_model(spark, data_dir, catalog.warned_account_history)


def partner_bank_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partner bank accounts that were paid by accounts warned or controlled on each run date."""
    return publish_model(spark, data_dir, catalog.partner_bank_referrals)


def current_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's current phone, email and address."""
    return preview_model(spark, data_dir, catalog.current_contacts, REPORT_DAY).drop(
        "table_date"
    )


def shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that share a phone, email or address with marked accounts, graded by risk."""
    return publish_report(spark, data_dir, catalog.shared_contacts)


def ip_payee_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP and payee pairs used by marked accounts, with the date each was first listed."""
    return publish_report(spark, data_dir, catalog.ip_payee_blacklist)


def blacklisted_ip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent transfers that match a blacklisted IP and payee pair used by at least two accounts."""
    return publish_report(spark, data_dir, catalog.blacklisted_ip_transfers)


def trace_ip_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs and devices of newly warned accounts, and other accounts that used those IPs on the same days."""
    return publish_model(spark, data_dir, catalog.trace_ip_device, WATCHLIST_DATES)


def shared_device_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account that logged in from a device used by a newly warned account."""
    return publish_model(
        spark, data_dir, catalog.shared_device_accounts, WATCHLIST_DATES
    )


def risky_device_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risky device registry after processing the watchlist dates, with members and their status."""
    return _get_report_day_snapshot(
        publish_model(spark, data_dir, catalog.risky_device_registry, WATCHLIST_DATES)
    )


def risky_ip_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risky IP registry after processing the watchlist dates, excluding expired IPs."""
    return _get_report_day_snapshot(
        publish_model(spark, data_dir, catalog.risky_ip_registry, WATCHLIST_DATES)
    )


def risky_device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that used a registered device yesterday, flagging normal accounts on heavily marked devices."""
    return publish_report(spark, data_dir, catalog.risky_device_activity)


def risky_ip_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts newly seen on registered IPs, and unmarked accounts that shared an IP with a newly warned one."""
    return publish_report(spark, data_dir, catalog.risky_ip_activity)


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rings of accounts linked transitively by shared devices, phones and emails."""
    return preview_model(spark, data_dir, catalog.account_rings, REPORT_DAY).drop(
        "table_date"
    )


def multi_hop_fund_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account reachable by transfers from warned and controlled accounts, in any number of hops."""
    return preview_model(
        spark, data_dir, catalog.multi_hop_fund_trace, REPORT_DAY
    ).drop("table_date")


def first_hop_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links behind the first-hop report: one row per counterparty, direction and restricted account."""
    feeds = open_feeds(spark, data_dir)
    net_ledger = net_reversals(
        feeds["ledger"], REPORT_DAY.reach_back(counterparties.HOP_DAYS)
    )
    return counterparties.first_hop_links(
        net_ledger, warning_status(feeds["warning_flags"], REPORT_DAY), REPORT_DAY.last
    )


def risky_device_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device registry with one row per device and account, including the membership start date."""
    return publish_report(spark, data_dir, catalog.risky_device_members)


def risky_ip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP registry with one row per address and account, including the membership start date."""
    return publish_report(spark, data_dir, catalog.risky_ip_members)


def counterparty_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per watchlist date, accounts with several counterparties that week and their 180-day counterparty count."""
    return publish_model(spark, data_dir, catalog.counterparty_fan_in, WATCHLIST_DATES)


def first_time_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report date's transfers to payees that the paying account had never paid before."""
    return counterparties.first_time_payees(
        net_reversals(open_feeds(spark, data_dir)["ledger"]), REPORT_DAY.last
    )
