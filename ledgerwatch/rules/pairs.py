"""Sequence rules that detect a deposit immediately followed by a withdrawal."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch import codes
from ledgerwatch.functions.clock import minute_boundaries_between, seconds_between
from ledgerwatch.functions.text import is_in
from ledgerwatch.operators.aggregates import (
    count_where,
    select_distinct,
    aggregate_by_key,
    sum_where,
)
from ledgerwatch.operators.filters import drop_missing_keys
from ledgerwatch.operators.joins import anti_join, join_as_of
from ledgerwatch.operators.membership import MemberSet
from ledgerwatch.operators.sequences import with_next_row, with_previous_row
from ledgerwatch.periods import ALL_DAYS, DateRange
from ledgerwatch.prepare.flows import (
    with_amount_flags,
    closing_balance,
    filter_by_event_date,
    filter_by_load_date,
)
from ledgerwatch.prepare.profiles import with_holder
from ledgerwatch.prepare.warnings import ACCOUNT_DAY_KEYS, with_status
from ledgerwatch.rules.suppression import (
    EVENING_REMARK,
    MORNING_REMARK,
    suppress_sent_alerts,
    with_remark,
)
from ledgerwatch.sources.feeds import get_lookup_entries


@dataclass(frozen=True)
class PairThresholds:
    max_closing: int = 10000
    min_inflows: int = 3
    min_odd_inflows: int = 2
    max_gap_seconds: int = 1200
    min_pairs: int = 3
    min_total_of_two_pairs: int = 90000


def exclude_payouts(postings: DataFrame) -> DataFrame:
    """Filter out government payouts, which legitimate customers often withdraw immediately."""
    return postings.filter(~F.col("txn_name").eqNullSafe(codes.GOVERNMENT_PAYOUT))


def filter_large_transactions(postings: DataFrame) -> DataFrame:
    """Return large inflows and ATM withdrawals that have a timestamp, as candidates for pair matching."""
    transactions = postings.filter(
        "is_large AND (is_inflow OR is_atm) AND ts IS NOT NULL"
    )
    return transactions.select(*ACCOUNT_DAY_KEYS, "seq_id", "ts", "amount", "is_atm")


def cashout_pairs(
    transactions: DataFrame, max_gap_seconds: int = PairThresholds.max_gap_seconds
) -> DataFrame:
    """Return inflows whose next transaction per account and ``table_date`` is an ATM withdrawal within the maximum gap."""
    return (
        with_next_row(
            transactions, ACCOUNT_DAY_KEYS, ["seq_id", "ts", "amount", "is_atm"]
        )
        .withColumn("gap_seconds", seconds_between("ts", "next.ts"))
        .filter(f"NOT is_atm AND next.is_atm AND gap_seconds <= {max_gap_seconds}")
        .selectExpr(
            "seq_id AS in_seq_id",
            "next.seq_id AS atm_seq_id",
            *ACCOUNT_DAY_KEYS,
            "ts AS in_ts",
            "amount AS in_amt",
            "next.amount AS atm_amt",
            "gap_seconds",
        )
    )


def batch_cashout_pairs(net: DataFrame, days: DateRange = ALL_DAYS) -> DataFrame:
    """Return the individual cash-out pairs in each net ledger batch, as evidence for alert investigations."""
    return cashout_pairs(
        filter_large_transactions(exclude_payouts(filter_by_load_date(net, days)))
    )


def _find_repeated_pairs(
    net: DataFrame,
    holders: DataFrame,
    status: DataFrame,
    lookup_lists: DataFrame,
    days: DateRange,
    limits: PairThresholds,
) -> DataFrame:
    postings = with_amount_flags(exclude_payouts(filter_by_event_date(net, days)))
    inflow_counts = aggregate_by_key(
        postings.filter("is_large AND is_inflow"),
        ACCOUNT_DAY_KEYS,
        large="count(*)",
        odd="count_if(is_odd)",
    )
    candidates = inflow_counts.filter(
        f"large >= {limits.min_inflows} AND odd >= {limits.min_odd_inflows}"
    ).select(*ACCOUNT_DAY_KEYS)
    candidates = MemberSet(candidates, "likely_days")
    postings = candidates.keep(postings)
    holders = candidates.by("act_no").keep(holders)
    status = candidates.keep(status)
    low_balance_days = aggregate_by_key(
        postings,
        ACCOUNT_DAY_KEYS,
        closing=closing_balance(),
        in_count=count_where("is_large AND is_inflow"),
        odd_count=count_where("is_large AND is_inflow AND is_odd"),
        in_total=sum_where("is_large AND is_inflow"),
        atm_total=sum_where("is_large AND is_atm"),
    ).filter(f"closing <= {limits.max_closing}")
    pairs = cashout_pairs(filter_large_transactions(postings), limits.max_gap_seconds)
    repeated_pairs = aggregate_by_key(
        pairs, ACCOUNT_DAY_KEYS, pair_count=F.count("*"), withdrawn=F.sum("atm_amt")
    ).filter(
        f"pair_count >= {limits.min_pairs} OR pair_count = 2 AND withdrawn >= {limits.min_total_of_two_pairs}"
    )
    already_listed = get_lookup_entries(lookup_lists, "early_listed", entry="act_no")
    alerts = anti_join(
        low_balance_days.join(repeated_pairs, list(ACCOUNT_DAY_KEYS)),
        already_listed,
        ACCOUNT_DAY_KEYS,
    )
    return with_status(with_holder(alerts, holders), status, "status").select(
        *ACCOUNT_DAY_KEYS,
        "age",
        "ocup_code",
        "nation_code",
        "status",
        "closing",
        "in_count",
        "odd_count",
        "in_total",
        "atm_total",
        "pair_count",
    )


def paired_cashout_early(
    early_net: DataFrame,
    holders: DataFrame,
    status: DataFrame,
    lookup_lists: DataFrame,
    days: DateRange,
    limits: PairThresholds = PairThresholds(),
) -> DataFrame:
    """Detect repeated non-round deposits withdrawn within minutes, using only the evening feed."""
    return with_remark(
        _find_repeated_pairs(early_net, holders, status, lookup_lists, days, limits),
        EVENING_REMARK,
    )


def paired_cashout(
    net: DataFrame,
    holders: DataFrame,
    status: DataFrame,
    lookup_lists: DataFrame,
    sent: DataFrame,
    days: DateRange,
    limits: PairThresholds = PairThresholds(),
) -> DataFrame:
    """Detect repeated non-round deposits withdrawn within minutes, excluding accounts ever sent in an evening alert."""
    alerts = _find_repeated_pairs(net, holders, status, lookup_lists, days, limits)
    return with_remark(suppress_sent_alerts(alerts, sent, "ever"), MORNING_REMARK)


def small_in_out(
    net: DataFrame,
    migrant_accounts: DataFrame,
    days: DateRange,
    max_amount: int = 4000,
    max_minutes: int = 30,
) -> DataFrame:
    """Detect a small machine deposit then withdrawal on migrant workers' accounts, which suggests testing of a sold card."""
    machine_postings = drop_missing_keys(
        filter_by_event_date(net, days), "dr_flg"
    ).filter(is_in("func_code", codes.MACHINE))
    postings = machine_postings.select(
        *ACCOUNT_DAY_KEYS,
        "acct_nbr_ori",
        "seq_id",
        "ts",
        "amount",
        "is_credit",
        "is_debit",
    )
    matches = (
        with_previous_row(
            join_as_of(postings, migrant_accounts, "act_no"),
            ACCOUNT_DAY_KEYS,
            ["ts", "amount", "is_credit"],
        )
        .filter(
            f"is_debit AND previous.is_credit AND amount <= {max_amount} AND previous.amount <= {max_amount}"
        )
        .filter(minute_boundaries_between("previous.ts", "ts") <= max_minutes)
    )
    return select_distinct(
        drop_missing_keys(matches, "acct_nbr_ori"), "table_date", "acct_nbr_ori"
    )
