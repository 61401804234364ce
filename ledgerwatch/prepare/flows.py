"""Posting classification and the daily per-account metrics used by the cash-out rules."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import codes
from ledgerwatch.functions.money import truncate_amount
from ledgerwatch.functions.text import is_in
from ledgerwatch.operators.aggregates import (
    count_where,
    min_where,
    aggregate_by_key,
    sum_where,
)
from ledgerwatch.operators.filters import (
    Band,
    filter_by_bands,
    drop_missing_keys,
    filter_by_dates,
)
from ledgerwatch.operators.membership import MemberSet
from ledgerwatch.periods import ALL_DAYS, DateRange
from ledgerwatch.prepare.warnings import ACCOUNT_DAY_KEYS

MetricsFn = Callable[[DataFrame], DataFrame]

LARGE_AMOUNT_THRESHOLD = 2000

_BALANCE_COLUMNS = ("opening", "closing", "lower_balance", "night_balance")


def classify_flows(postings: DataFrame) -> DataFrame:
    """Add ``amount`` and ``balance`` truncated to whole units, plus the boolean flags used by the rules."""
    is_credit = F.col("dr_flg") == codes.CREDIT
    is_debit = F.col("dr_flg") == codes.DEBIT
    amount = truncate_amount("txn_amt")
    return postings.withColumns(
        {
            "amount": amount,
            "balance": truncate_amount("ps_bal"),
            "is_credit": is_credit,
            "is_debit": is_debit,
            "is_inflow": is_credit & is_in("func_code", codes.INFLOW),
            "is_outflow": is_debit & is_in("func_code", codes.OUTFLOW),
            "is_atm": is_debit & is_in("func_code", codes.ATM),
            "is_large": amount > LARGE_AMOUNT_THRESHOLD,
        }
    )


def with_amount_flags(postings: DataFrame) -> DataFrame:
    """Add ``is_round`` and ``is_odd``. An amount ending in 85 is a round amount minus the transfer fee, so is not odd."""
    return postings.selectExpr(
        "*",
        "amount % 1000 = 0 AS is_round",
        "amount % 1000 <> 0 AND abs(amount % 100) <> 85 AS is_odd",
    )


def filter_by_load_date(postings: DataFrame, days: DateRange) -> DataFrame:
    """Return classified postings loaded on ``days``, dropping rows with no account number."""
    return classify_flows(drop_missing_keys(filter_by_dates(postings, days), "act_no"))


def filter_by_event_date(
    postings: DataFrame, days: DateRange, account_col: str = "act_no"
) -> DataFrame:
    """Return classified postings that have an account and occurred on ``days``, with ``table_date`` as the event date."""
    filtered = drop_missing_keys(
        filter_by_dates(postings, days, "cpu_date"), account_col
    )
    return classify_flows(filtered.withColumn("table_date", F.col("cpu_date")))


def closing_balance(column: str = "balance") -> Column:
    """Return an aggregate expression for the balance after a group's last posting, or 0 if null."""
    return F.expr(f"coalesce(max(struct(ts, seq_id, {column})).{column}, 0)")


def opening_balance() -> Column:
    """Return an aggregate expression for the balance before a group's first posting, or 0 if null."""
    return F.expr(
        "coalesce(min(struct(ts, seq_id, balance + IF(is_credit, -amount, amount) AS before)).before, 0)"
    )


def account_day_flows(net: DataFrame, days: DateRange = ALL_DAYS) -> DataFrame:
    """Aggregate inflow, withdrawal, timing and balance metrics per account and batch, with amounts in whole units."""
    return aggregate_by_key(
        with_amount_flags(filter_by_load_date(net, days)),
        ACCOUNT_DAY_KEYS,
        in_count=count_where("is_inflow"),
        in_total=sum_where("is_inflow"),
        large_in_count=count_where("is_inflow AND is_large"),
        large_in_total=sum_where("is_inflow AND is_large"),
        round_in_count=count_where("is_inflow AND is_round"),
        round_in_total=sum_where("is_inflow AND is_round"),
        atm_count=count_where("is_atm"),
        atm_total=sum_where("is_atm"),
        out_total=sum_where("is_outflow"),
        first_in=min_where("is_inflow"),
        first_atm=min_where("is_atm"),
        opening=opening_balance(),
        closing=closing_balance(),
    )


def likely_days(
    postings: DataFrame, metrics_fn: MetricsFn, bands: Collection[Band]
) -> MemberSet:
    """Return the candidate account-days whose metrics fall within any band, ignoring balance thresholds.

    Opening and closing balances force a sort-based aggregation, while counts and sums use hash aggregation.
    This prefilter applies all other thresholds, so full metrics are only needed for the few days that pass.
    """
    prefilter_bands = [
        {name: bounds for name, bounds in band.items() if name not in _BALANCE_COLUMNS}
        for band in bands
    ]
    return MemberSet(
        filter_by_bands(metrics_fn(postings), prefilter_bands).select(
            *ACCOUNT_DAY_KEYS
        ),
        "likely_days",
    )


def aggregate_days_in_bands(
    postings: DataFrame, metrics_fn: MetricsFn, bands: Collection[Band]
) -> DataFrame:
    """Return the metrics of the account-days that fall within any of the bands."""
    return filter_by_bands(
        metrics_fn(likely_days(postings, metrics_fn, bands).keep(postings)), bands
    )
