"""Counterparty link analysis: accounts linked to a warned account by transfers or payee registrations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch import codes
from ledgerwatch.functions.money import truncate_amount
from ledgerwatch.functions.text import flag, is_in
from ledgerwatch.functions.traits import account_order_sql, get_trait
from ledgerwatch.operators.aggregates import (
    count_where,
    select_distinct,
    concat_members_by_key,
    aggregate_by_key,
)
from ledgerwatch.operators.bitmaps import RollingSets
from ledgerwatch.operators.filters import drop_missing_keys, filter_by_dates
from ledgerwatch.operators.graphs import nearest_sources
from ledgerwatch.operators.joins import (
    anti_join,
    with_membership_flag,
    join_lookback,
    join_lookup,
    semi_join,
)
from ledgerwatch.operators.membership import MemberSet
from ledgerwatch.periods import DateRange, add_days
from ledgerwatch.prepare.flows import filter_by_event_date
from ledgerwatch.prepare.profiles import with_holder
from ledgerwatch.prepare.warnings import ACCOUNT_DAY_KEYS, newly_warned, with_status
from ledgerwatch.sources.feeds import get_lookup_entries, get_remote_branches
from ledgerwatch.storage import materialize

# Lookback windows, in days before the run date. The run date itself is always included too.
HOP_DAYS = 30
SHARED_DAYS = 179
PAYEE_DAYS = 179
HISTORY_DAYS = 89
REFERRAL_DAYS = 29

ADULT_AGE = 18


def _get_restricted_accounts(status: DataFrame, day: date) -> DataFrame:
    return filter_by_dates(status, DateRange.day(day)).filter(
        is_in("status", codes.RESTRICTED)
    )


def _get_recent_transfers(net: DataFrame, day: date) -> DataFrame:
    """Return recent transfers with a well-formed counterparty account, adding that account's ``branch``."""
    recent_postings = drop_missing_keys(
        filter_by_dates(net, DateRange.trailing(day, HOP_DAYS)), "act_no"
    )
    transfers = recent_postings.filter(is_in("func_code", codes.HOP)).withColumn(
        "branch", get_trait(net, "counterparty_branch")
    )
    return transfers.filter("branch IS NOT NULL")


def first_hop_links(net: DataFrame, status: DataFrame, day: date) -> DataFrame:
    """Return each distinct ``counterparty``, ``direction`` and warned or controlled ``source``, with its status."""
    return _build_links_with_branch(net, status, day).drop("branch")


def _build_links_with_branch(net: DataFrame, status: DataFrame, day: date) -> DataFrame:
    is_traced = (F.col("txn_type") != codes.UNTRACED_TYPE) & ~F.col(
        "txn_name"
    ).eqNullSafe(codes.PASSBOOK_MOVE)
    transfers = _get_recent_transfers(net, day).filter(is_traced)
    return (
        join_lookup(
            transfers,
            _get_restricted_accounts(status, day).select("act_no", "status"),
            ["act_no"],
        )
        .selectExpr(
            "own_trans_acct AS counterparty",
            "branch",
            f"IF(dr_flg = '{codes.DEBIT}', '<-', '->') AS direction",
            "act_no AS source",
            "status AS source_status",
        )
        .distinct()
    )


def first_hop_counterparties(
    net: DataFrame,
    status: DataFrame,
    holders: DataFrame,
    lookup_lists: DataFrame,
    day: date,
) -> DataFrame:
    """Return first-hop counterparties linked to 2+ warned accounts, only 2+ controlled ones, or on the partner list."""
    links = materialize(
        _build_links_with_branch(net, status, day).withColumnRenamed(
            "counterparty", "act_no"
        ),
        "links",
    )
    keys = ["act_no", "direction"]
    link_counts = aggregate_by_key(
        links,
        [*keys, "branch"],
        warned=count_where(F.col("source_status") == codes.WARNED),
        controlled=count_where(F.col("source_status") == codes.CONTROLLED),
    )
    statuses_sql = f"repeat('{codes.WARNED}', least(warned, 2)) || repeat('{codes.CONTROLLED}', least(controlled, 2))"
    pattern_sql = f"left({statuses_sql}, 2)"
    current_lists = filter_by_dates(lookup_lists, DateRange.day(day))

    matches = with_membership_flag(
        link_counts.withColumns(
            {"pattern": F.expr(pattern_sql), "table_date": F.lit(day)}
        ),
        get_lookup_entries(current_lists, "partner", entry="act_no"),
        ["act_no"],
        "is_partner",
    ).filter(
        is_in("pattern", [codes.WARNED * 2, codes.CONTROLLED * 2]) | F.col("is_partner")
    )
    sources = concat_members_by_key(
        semi_join(links, matches, keys),
        keys,
        "source_status || '_' || source",
        "/",
        "sources",
    )
    matches = matches.join(sources, keys)
    matches = with_membership_flag(
        matches,
        get_lookup_entries(current_lists, "low_income", entry="act_no"),
        ["act_no"],
        "is_low_income",
    )
    matches = with_holder(
        with_status(matches, _get_restricted_accounts(status, day), "status"),
        holders,
        "left",
    )
    return with_membership_flag(
        matches, get_remote_branches(lookup_lists), ["branch"], "is_remote"
    ).select(
        F.col("act_no").alias("counterparty"),
        "direction",
        "pattern",
        "sources",
        "is_partner",
        F.expr("coalesce(status, '') AS status"),
        "branch",
        "is_remote",
        "is_low_income",
        "exact_age",
        flag(f"exact_age < {ADULT_AGE}").alias("is_minor"),
        flag(f"ocup_code = '{codes.MIGRANT_WORKER}'").alias("is_migrant"),
        flag(f"ocup_code = '{codes.STUDENT}' AND is_foreign").alias("is_student"),
        flag("is_payroll").alias("is_payroll"),
    )


def _get_counterparty_pairs(net: DataFrame, days: DateRange) -> DataFrame:
    """Return account and same-bank ``counterparty`` pairs, in either direction, with the event date as ``seen``."""
    return (
        drop_missing_keys(filter_by_event_date(net, days), "own_trans_acct")
        .filter(
            F.col("is_inflow")
            | F.col("is_debit") & is_in("func_code", codes.TRANSFER_OUT)
        )
        .filter(is_in("bnk_id", codes.OWN_BANK_IDS))
        .selectExpr("act_no", "own_trans_acct AS counterparty", "cpu_date AS seen")
    )


def shared_counterparty_window(day: date) -> DateRange:
    """Return the event date range relevant to shared counterparties on this run date or any later one."""
    return DateRange(add_days(day, -SHARED_DAYS), date.max)


def recent_dealings(
    net: DataFrame, loaded: DateRange, previous: DataFrame | None = None
) -> DataFrame:
    """Build 180-day bitmaps of each counterparty's accounts by merging the ``loaded`` batches into ``previous``.

    All accounts are included, because any of them may be marked later.
    """
    pairs = _get_counterparty_pairs(
        filter_by_dates(net, loaded), shared_counterparty_window(loaded.last)
    )
    pair_cols = ("counterparty", "act_no")
    account_sets = (
        RollingSets.empty(pairs, *pair_cols)
        if previous is None
        else RollingSets.from_table(previous, *pair_cols)
    )
    return account_sets.advanced(
        pairs, DateRange.trailing(loaded.last, SHARED_DAYS)
    ).as_table()


def _get_counterparty_sets(
    dealings: DataFrame, net: DataFrame, day: date
) -> RollingSets:
    """Merge the day's ``recent_dealings`` with late-arriving batches. A same-day run has no such batches."""
    account_sets = RollingSets.from_table(dealings, "counterparty", "act_no")
    window = DateRange.trailing(day, SHARED_DAYS)
    late_pairs = _get_counterparty_pairs(net.filter(F.col("table_date") > day), window)
    return (
        account_sets
        if late_pairs.isEmpty()
        else account_sets.advanced(late_pairs, window)
    )


def shared_counterparties(
    dealings: DataFrame,
    net: DataFrame,
    status: DataFrame,
    day: date,
    min_marked: int = 2,
) -> DataFrame:
    """Return same-bank accounts that sent to or received from at least ``min_marked`` currently marked accounts."""
    current_status = filter_by_dates(status, DateRange.day(day))
    marked_sets = _get_counterparty_sets(dealings, net, day).among(
        current_status.filter(F.col("effective_mark") == codes.MARKED_FLAG)
    )
    marked_counts = marked_sets.counts(
        DateRange.trailing(day, SHARED_DAYS), "marked_count"
    )
    counterparty_status = current_status.selectExpr(
        "act_no AS counterparty", "status_label", "effective_mark", "warn_date"
    )
    return marked_counts.filter(f"marked_count >= {min_marked}").join(
        counterparty_status, "counterparty", "left"
    )


def counterparty_fan_in(
    dealings: DataFrame,
    net: DataFrame,
    day: date,
    recent_days: int = 7,
    min_recent: int = 2,
) -> DataFrame:
    """Return accounts that recently transacted with at least ``min_recent`` others, with recent and 180-day counts.

    A merchant accumulates counterparties over months, whereas an account collecting from victims gains them in days.
    """
    account_sets = _get_counterparty_sets(dealings, net, day)
    recent_counts = account_sets.counts(
        DateRange.trailing(day, recent_days - 1), "recent_count"
    )
    total_counts = account_sets.counts(
        DateRange.trailing(day, SHARED_DAYS), "account_count"
    )
    return recent_counts.filter(f"recent_count >= {min_recent}").join(
        total_counts, "counterparty"
    )


def first_time_payees(net: DataFrame, day: date) -> DataFrame:
    """Aggregate a batch's transfers by account and payee, keeping only pairs that appear in no earlier batch.

    The full history is scanned, but a Bloom filter on the day's pairs limits the shuffle to likely matches.
    """
    pair_keys = ["act_no", "bnk_id", "payee"]
    is_transfer = is_in("func_code", codes.TRANSFER_OUT)
    transfers = drop_missing_keys(
        net.filter(is_transfer & (F.col("dr_flg") == codes.DEBIT)),
        "act_no",
        "own_trans_acct",
    )
    bank = F.expr(f"coalesce(nullif(bnk_id, ''), '{codes.OWN_BANK}')")
    transfers = transfers.withColumns(
        {"payee": F.col("own_trans_acct"), "bnk_id": bank}
    )
    agg_exprs = {
        "transfer_count": "count(*)",
        "amount_total": F.zeroifnull(F.sum(truncate_amount("txn_amt"))),
    }
    current_pairs = MemberSet(
        aggregate_by_key(
            filter_by_dates(transfers, DateRange.day(day)), pair_keys, **agg_exprs
        ),
        "payees",
        keys=pair_keys,
    )
    candidate_matches, _ = current_pairs.bloom_filter.sift(
        transfers.filter(F.col("table_date") < day).select(*pair_keys)
    )
    return anti_join(current_pairs.members, candidate_matches, pair_keys)


def designated_payee_links(
    payee_registrations: DataFrame, warning_flags: DataFrame, day: date
) -> DataFrame:
    """Return the other account in every same-bank payee registration that involves a marked account."""
    current_flags = drop_missing_keys(
        filter_by_dates(warning_flags, DateRange.day(day)), "act_no"
    )
    marked_flags = current_flags.filter(F.col("warn_mark") == codes.MARKED_FLAG)
    marked_accounts = aggregate_by_key(
        marked_flags,
        [F.col("act_no").alias("marked_act")],
        warn_date=F.max("warn_date"),
    )
    bidirectional_links = (
        filter_by_dates(payee_registrations, DateRange.trailing(day, PAYEE_DAYS))
        .filter(
            f"apply_flg = '0' AND bank_no = '{codes.OWN_BANK}' AND NOT is_giro_act_flg"
        )
        .selectExpr(
            """stack(2, act_no_out, 'payee_of_marked', act_no_in,
                        act_no_in, 'payer_to_marked', act_no_out) AS (marked_act, link, act_no)""",
            "ori_req_date",
        )
    )
    return join_lookup(bidirectional_links, marked_accounts, ["marked_act"]).select(
        "act_no",
        "link",
        "ori_req_date",
        "marked_act",
        "warn_date",
        flag(f"warn_date = DATE'{day}' - 1").alias("is_new_warning"),
    )


def warned_account_history(
    net: DataFrame, warning_flags: DataFrame, days: DateRange
) -> DataFrame:
    """Return 90 days of postings for each account warned the day before the run date, for investigators."""
    warned_accounts = MemberSet(
        newly_warned(warning_flags, days), "newly_warned", keys=["act_no"]
    )
    postings = warned_accounts.keep(
        filter_by_dates(net, days.reach_back(HISTORY_DAYS), "cpu_date").drop(
            "table_date"
        )
    )
    return join_lookback(
        warned_accounts.members, postings, "act_no", "cpu_date", HISTORY_DAYS
    ).select(
        "table_date",
        "seq_id",
        "act_no",
        "cpu_date",
        "txn_time",
        "txn_name",
        "func_code",
        "channel_flg",
        "dr_flg",
        truncate_amount("txn_amt").alias("txn_amt"),
        "ps_bal",
        "txn_type",
        "txn_brh",
        "own_trans_acct",
        "bnk_id",
    )


def partner_bank_referrals(
    net: DataFrame,
    account_changes: DataFrame,
    days: DateRange,
    bank: str = codes.PARTNER_BANK,
) -> DataFrame:
    """Return partner bank accounts recently paid by an account that was warned or controlled on the run date."""
    restriction_events = (
        drop_missing_keys(filter_by_dates(account_changes, days, "txn_date"), "act_no")
        .filter(is_in("func_code", [codes.WARNING_SET_EVENT, codes.CONTROL_SET_EVENT]))
        .filter(~F.col("txm_memo").eqNullSafe(codes.RELEASE_MEMO))
    )
    restricted_accounts = select_distinct(
        restriction_events.withColumn("table_date", F.col("txn_date")),
        *ACCOUNT_DAY_KEYS,
    )
    payments = (
        drop_missing_keys(
            filter_by_dates(net, days.reach_back(REFERRAL_DAYS)), "own_trans_acct"
        )
        .filter((F.col("dr_flg") == codes.DEBIT) & (F.col("bnk_id") == bank))
        .selectExpr(
            "act_no", "table_date AS loaded", "own_trans_acct AS payee", "bnk_id"
        )
    )
    referrals = join_lookback(
        restricted_accounts, payments, "act_no", "loaded", REFERRAL_DAYS
    )
    return select_distinct(referrals, "table_date", "payee", "bnk_id")


def multi_hop_fund_trace(net: DataFrame, status: DataFrame, day: date) -> DataFrame:
    """Return every same-bank account reachable by a chain of transfers from a warned or controlled account."""
    payments = _get_recent_transfers(net, day).filter(
        (F.col("dr_flg") == codes.DEBIT) & is_in("bnk_id", codes.OWN_BANK_IDS)
    )
    edges = payments.selectExpr("act_no AS node", "own_trans_acct AS neighbour")
    source_nodes = _get_restricted_accounts(status, day).selectExpr(
        "act_no AS node", f"struct({account_order_sql(status)}) AS origin"
    )
    return nearest_sources(edges, source_nodes).selectExpr(
        "node AS act_no", "hops", "origin.act_no AS origin"
    )
