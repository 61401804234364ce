"""Detect micro-transactions that fraud rings use to verify that an account is still active."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerwatch import codes
from ledgerwatch.functions.text import is_in
from ledgerwatch.operators.aggregates import (
    count_distinct_by_key,
    select_top_per_key,
    aggregate_by_key,
)
from ledgerwatch.operators.filters import filter_by_dates
from ledgerwatch.operators.joins import with_membership_flag, join_lookup
from ledgerwatch.operators.membership import MemberSet
from ledgerwatch.periods import DateRange
from ledgerwatch.prepare.flows import (
    closing_balance,
    filter_by_event_date,
    filter_by_load_date,
)
from ledgerwatch.prepare.netting import with_posting_time
from ledgerwatch.prepare.profiles import with_holder
from ledgerwatch.prepare.warnings import ACCOUNT_DAY_KEYS
from ledgerwatch.sources.feeds import get_lookup_entries

IS_PROBE = f"func_code = '{codes.PROBE_DEPOSIT}' AND txn_amt = 1 AND txn_memo = '{codes.PROBE_MEMO}'"


def micro_reversals(
    ledger: DataFrame,
    days: DateRange,
    amount_below: int = 100,
    min_counterparties: int = 2,
    closing_below: int = 5000,
) -> DataFrame:
    """Detect low-balance accounts with reversed micro-transfers to multiple counterparties. Reads the raw ledger."""
    postings = filter_by_load_date(ledger, days)
    reversed_transfers = (
        postings.filter(
            is_in("func_code", codes.REVERSED_TRANSFER)
            & is_in("txn_name", codes.REVERSED_TRANSFER_NAMES)
        )
        .filter(f"amount < {amount_below}")
        .fillna("", ["bnk_id", "own_trans_acct"])
    )
    counterparty_counts = count_distinct_by_key(
        reversed_transfers,
        ACCOUNT_DAY_KEYS,
        ["bnk_id", "own_trans_acct"],
        counterparty_count="true",
    )
    candidates = MemberSet(
        counterparty_counts.filter(f"counterparty_count >= {min_counterparties}"),
        "likely_days",
        keys=ACCOUNT_DAY_KEYS,
    )
    candidate_postings = join_lookup(
        candidates.narrow(postings), candidates.members, ACCOUNT_DAY_KEYS
    )
    metrics = aggregate_by_key(
        with_posting_time(candidate_postings),
        counterparty_counts.columns,
        closing=closing_balance(),
    )
    return metrics.filter(f"closing < {closing_below}")


def probe_deposit(
    net: DataFrame,
    holders: DataFrame,
    lookup_lists: DataFrame,
    days: DateRange,
    max_balance: int = 3000,
) -> DataFrame:
    """Return each account's first one-unit probe deposit of the day, if the balance is low or the holder is at risk.

    Foreign and low-income holders are treated as at risk of being recruited as money mules.
    """
    probes = filter_by_event_date(net.filter(IS_PROBE), days).select(
        *ACCOUNT_DAY_KEYS, "ts", "seq_id", "ps_bal"
    )
    first_probes = select_top_per_key(
        probes, ACCOUNT_DAY_KEYS, ["ts", "seq_id"], lowest=True
    ).filter("ps_bal IS NOT NULL")
    low_income = get_lookup_entries(
        filter_by_dates(lookup_lists, days), "low_income", entry="act_no"
    )
    candidates = MemberSet(first_probes, "probed", keys=ACCOUNT_DAY_KEYS)
    enriched = with_holder(
        candidates.members, candidates.by("act_no").keep(holders), "left"
    )
    return (
        with_membership_flag(
            enriched, candidates.keep(low_income), ACCOUNT_DAY_KEYS, "is_low_income"
        )
        .filter(f"ps_bal <= {max_balance} OR is_foreign OR is_low_income")
        .select(
            *ACCOUNT_DAY_KEYS,
            "seq_id",
            "ps_bal",
            "ocup_code",
            "nation_code",
            "is_low_income",
        )
    )
