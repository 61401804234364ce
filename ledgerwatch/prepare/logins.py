"""Extract logins and transfers from the online channel log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch import codes
from ledgerwatch.functions.text import flag, null_if_blank, is_in
from ledgerwatch.functions.traits import (
    ACCOUNT_ORDER,
    get_stored_trait_columns,
    account_order_sql,
)
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.filters import drop_missing_keys, filter_by_dates
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.periods import DateRange
from ledgerwatch.prepare.masters import account_master_feed

RECENT_DAYS = 89
"""Lookback for logins and account activity, giving a 90-day window that includes the run date."""


def extract_logins(channel_log: DataFrame) -> DataFrame:
    """Return successful app and web logins. ``trusted`` indicates whether the logged account number is reliable."""
    is_app = F.col("channel") == "app"
    is_web = F.col("channel") == "web"
    is_login = is_app & is_in("func_code", codes.APP_LOGIN) | is_web & is_in(
        "func_code", codes.WEB_LOGIN
    )
    return (
        channel_log.filter("result_flg = '0'")
        .filter(is_login)
        .select(
            "channel",
            "log_req_date",
            "ip",
            F.when(is_app, F.col("device_id")).alias("device_id"),
            flag("is_valid_act_flg = 'Y'").alias("trusted"),
            null_if_blank("act_no").alias("act_no"),
            null_if_blank("id").alias("id"),
        )
    )


def extract_trusted_logins(channel_log: DataFrame) -> DataFrame:
    return extract_logins(channel_log).filter("trusted AND act_no IS NOT NULL")


def extract_transfers(channel_log: DataFrame) -> DataFrame:
    """Return successful online transfers on any channel, dropping rows with no account number."""
    return drop_missing_keys(
        channel_log.filter("result_flg = '0' AND txn_amt >= 1"), "act_no"
    )


def accounts_by_customer(account_master: DataFrame, days: DateRange) -> DataFrame:
    """Return the most recently used account and the newest open account for each run date and customer."""
    columns = ("id", "status_pba_code", "last_tx_date", "open_date", "is_valid_act_flg")
    accounts = account_master_feed(account_master).at(
        days, *columns, *get_stored_trait_columns(account_master, ACCOUNT_ORDER)
    )
    is_active = f"is_open OR last_tx_date > table_date - {RECENT_DAYS}"
    order_sql = account_order_sql(account_master)
    latest_accounts = aggregate_by_key(
        drop_missing_keys(accounts, "id").withColumn(
            "is_open", ~is_in("status_pba_code", codes.CLOSED)
        ),
        ["table_date", "id"],
        active_act=f"max(IF({is_active}, struct(last_tx_date, {order_sql}), NULL)).act_no",
        newest=f"max(IF(is_open, struct(open_date, {order_sql}, is_valid_act_flg), NULL))",
    )
    opened_act = "IF(newest.is_valid_act_flg = 'Y', newest.act_no, NULL) AS opened_act"
    return latest_accounts.selectExpr("table_date", "id", "active_act", opened_act)


def _resolve_accounts(logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve accounts for logins that have a run date. Only the few untrusted logins with a customer ID are joined."""
    needs_lookup = F.expr("NOT trusted AND id IS NOT NULL")
    trusted_account = F.when(F.col("trusted"), F.col("act_no"))
    direct = logins.filter(~needs_lookup).withColumns(
        {"active_act": trusted_account, "opened_act": trusted_account}
    )
    looked_up = join_lookup(
        logins.filter(needs_lookup), accounts, ["table_date", "id"], "left"
    )
    return direct.unionByName(looked_up).drop("act_no", "id")


def resolve_logins(
    channel_log: DataFrame, account_master: DataFrame, day: date
) -> DataFrame:
    """Resolve each login to its logged account if trusted, otherwise to the customer's accounts as of ``day``.

    Tracing uses ``active_act`` (most recently used); the watchlists use ``opened_act`` (most recently opened).
    """
    logins = extract_logins(channel_log).withColumn("table_date", F.lit(day))
    return _resolve_accounts(
        logins, accounts_by_customer(account_master, DateRange.day(day))
    ).drop("table_date")


def get_recent_logins(
    channel_log: DataFrame, days: DateRange, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Return the logins in any run date's lookback window, once each and without resolving their accounts."""
    return extract_logins(
        filter_by_dates(channel_log, days.reach_back(lookback_days), "log_req_date")
    )


def explode_by_run_date(
    logins: DataFrame, accounts: DataFrame, days: DateRange
) -> DataFrame:
    """Explode each login into one row per run date (``table_date``) whose lookback window contains it.

    Accounts are resolved against the output of ``accounts_by_customer``. Each login yields up to 90 rows, so filter first.
    """
    exploded = logins.withColumn(
        "table_date", days.each_between("log_req_date", f"log_req_date + {RECENT_DAYS}")
    )
    return _resolve_accounts(exploded, accounts)
