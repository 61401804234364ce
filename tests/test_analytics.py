"""Tests for the analytics reports, using hand-computed rows on both sides of each threshold."""

from datetime import date

from ledgerwatch.analytics import bands, behaviour, cases, quality, tuning
from ledgerwatch.ingest.queries import conflicting_copies
from ledgerwatch.links.counterparties import first_hop_links
from ledgerwatch.periods import DateRange
from ledgerwatch.prepare.flows import account_day_flows
from ledgerwatch.prepare.netting import with_posting_time
from ledgerwatch.prepare.warnings import extract_warning_events, warning_status
from tests.deliveries import make_landing_file
from tests.support import (
    day,
    make_pass_through_postings,
    make_lookup_entry,
    posting,
    make_request,
    collect_sorted_rows,
    warning,
)

TODAY = DateRange.day(day())


def alerts(spark, *rows):
    dated_rows = [(rule, day(offset), act_no) for rule, offset, act_no in rows]
    return spark.createDataFrame(
        dated_rows, "rule_name string, table_date date, act_no string"
    )


def test_alert_is_confirmed_by_warning_on_same_day_or_within_30_days(spark, feeds_of):
    warnings_df = extract_warning_events(
        feeds_of(warning_flags=[warning("A", warned=-1)] * 2)["warning_flags"]
    )
    alerts_df = alerts(
        spark,
        *(("rule", offset, "A") for offset in (-32, -31, -1, 0)),
        ("rule", -1, "B"),
        ("rule", -2, "B"),
    )
    assert collect_sorted_rows(
        cases.rule_backtest(alerts_df, warnings_df, ["rule", "silent"])
    ) == [
        ("rule", 6, 2, 2, 33.33, 15.0),
        ("silent", 0, 0, 0, 0.0, None),
    ]


def test_cases_rank_by_rules_then_alerts_then_account(spark, feeds_of):
    status_df = warning_status(
        feeds_of(warning_flags=[warning("B"), warning("A", on=-1)])["warning_flags"]
    )
    alert_rows = [
        ("y", 0, "D"),
        ("x", 0, "D"),
        *(("x", offset, "C") for offset in (-2, -1, 0)),
        ("x", 0, "B"),
        ("y", 0, "A"),
    ]
    summary_df = cases.account_alert_summary(
        alerts(spark, *alert_rows), status_df, day()
    )
    assert collect_sorted_rows(
        summary_df, "case_rank", "act_no", "rules", "day_count", "first_alert", "marked"
    ) == [
        (1, "D", "x,y", 1, day(), False),
        (2, "C", "x", 3, day(-2), False),
        (3, "A", "y", 1, day(), False),
        (4, "B", "x", 1, day(), True),
    ]


def test_flow_ratio_7_and_180_day_windows_include_current_day(feeds_of):
    amounts = {0: 1, -6: 20, -7: 300, -179: 4000, -180: 50000}
    ledger_df = feeds_of(
        ledger=[
            posting("A", "90000", "A403", amount, on=offset)
            for offset, amount in amounts.items()
        ]
    )["ledger"]
    today_df = behaviour.flow_ratio_features(with_posting_time(ledger_df)).filter(
        TODAY.holds("cpu_date")
    )
    assert collect_sorted_rows(
        today_df, "in_7d", "in_180d", "atm_180d", "atm_share"
    ) == [(21, 4321, 0, 0)]


def test_reconciliation_matches_duplicates_one_to_one(feeds_of):
    def make_postings(*amounts):
        return [posting("A", "90000", "A403", amount) for amount in amounts]

    feeds = feeds_of(
        ledger=make_postings(1, 1, 2), early_ledger=make_postings(1, "2.01")
    )
    report_df = quality.early_feed_reconciliation(
        feeds["ledger"], feeds["early_ledger"]
    )
    assert collect_sorted_rows(report_df) == [(day(), 2, 3, 1, 1, 2, 33.33)]


def test_format_audit_distinguishes_missing_from_malformed(feeds_of):
    account_numbers = [
        "1" * 12,
        f" {'1' * 12} ",
        "1" * 11,
        "1" * 13,
        "1" * 12 + "\n",
        "１" * 12,
        " ",
        None,
    ]
    ledger_df = feeds_of(
        ledger=[posting(act_no, "90000", "A403", 1) for act_no in account_numbers]
    )["ledger"]
    audit_df = quality.audit_formats(ledger_df, quality.IDENTIFIER_FORMATS["ledger"])
    assert collect_sorted_rows(audit_df) == [("act_no", day(), 8, 2, 4, 2)]


def test_feed_checks_detect_gaps_delays_duplicates_and_balance_breaks(feeds_of):
    ledger_df = feeds_of(
        ledger=[
            posting("A", "090000", "A403", 10, 10, on=-4, loaded=-2),
            posting("A", "100000", "A501", -4, 6, on=-4, loaded=0),
            posting("A", "100000", "A501", -4, 6, on=-4, loaded=1),
            posting("B", "090000", "A403", 5, 99, on=-1, loaded=0),
            posting("B", "090000", "A403", 5, 50, on=1, loaded=0),
        ]
    )["ledger"]
    completeness_df = quality.feed_completeness(
        {"ledger": ledger_df}, TODAY.reach_back(9)
    )
    assert collect_sorted_rows(completeness_df.drop("feed")) == [
        (day(-2), 1, 0),
        (day(-1), 0, 0),
        (day(), 3, 600),
    ]
    assert collect_sorted_rows(quality.posting_lateness(ledger_df)) == [
        (day(-2), 1, 0, 0, 1, 0, 2),
        (day(), 3, 0, 1, 1, 0, 4),
        (day(1), 1, 0, 0, 1, 1, 5),
    ]
    assert collect_sorted_rows(
        quality.resent_postings(ledger_df), "txn_amt", "copy_count", "last_loaded"
    ) == [(4, 2, day(1))]
    assert collect_sorted_rows(
        quality.balance_chain_breaks(ledger_df), "act_no", "unexplained"
    ) == [("A", 4)]


def test_near_miss_fails_exactly_one_threshold(feeds_of):
    two_miss_postings = [
        *make_pass_through_postings("two", closing=1001),
        posting("two", "080000", "A401", -20000),
    ]
    feeds = feeds_of(
        ledger=[
            *make_pass_through_postings("hit", closing=1000),
            *make_pass_through_postings("one", closing=1001),
            *two_miss_postings,
        ]
    )
    near_misses_df = tuning.find_near_misses(
        account_day_flows(with_posting_time(feeds["ledger"])), TODAY
    )
    assert collect_sorted_rows(near_misses_df) == [(day(), "one", 1, "closing", 1001)]


def test_evening_alerts_are_compared_with_next_full_batch(feeds_of):
    feeds = feeds_of(
        early_ledger=[
            *make_pass_through_postings("both"),
            *make_pass_through_postings("evening"),
        ],
        ledger=[
            *make_pass_through_postings("both", loaded=1),
            *make_pass_through_postings("morning", loaded=1),
            *make_pass_through_postings("evening", loaded=2),
        ],
    )
    net_ledgers = (
        with_posting_time(feeds[name]) for name in ("early_ledger", "ledger")
    )
    assert collect_sorted_rows(tuning.evening_alert_outcomes(*net_ledgers, TODAY)) == [
        (day(), 1, 1, 1)
    ]


def test_cash_limit_days_and_code_coverage_use_whole_currency_units(feeds_of):
    withdrawals = [
        posting("A", "90000", "A501", -amount, on=offset)
        for offset, amount in ((-1, 98000), (-1, 2000), (0, 99999.99))
    ]
    ledger_df = with_posting_time(
        feeds_of(ledger=[*withdrawals, posting("B", "90000", "????", -100000)])[
            "ledger"
        ]
    )
    assert collect_sorted_rows(tuning.cash_limit_days(ledger_df)) == [
        ("A", 2, 1, day(-1), 100000)
    ]
    assert collect_sorted_rows(tuning.posting_code_coverage(ledger_df)) == [
        ("????", "1", "unlisted", 1, 1, 1, 100000),
        ("A501", "1", "atm", 3, 2, 2, 199999),
    ]


def test_allow_list_candidates_need_ten_accounts_and_exclude_listed_entries(feeds_of):
    account_counts = {"10.0.0.1": 10, "10.0.0.2": 9, "10.1.0.1": 10, "10.11.0.1": 10}
    requests = [
        make_request(str(i), 0, ip)
        for ip, count in account_counts.items()
        for i in range(count)
    ]
    feeds = feeds_of(
        channel_log=requests * 2,
        warning_flags=[warning("0")],
        lookup_lists=[make_lookup_entry("allow_ip", "10.1")],
    )
    status_df = warning_status(feeds["warning_flags"])
    candidates_df = tuning.allow_list_candidates(
        feeds["channel_log"], status_df, feeds["lookup_lists"], day()
    )
    assert collect_sorted_rows(candidates_df) == [
        ("ip", "10.0.0.1", 10, 1, 10),
        ("ip", "10.11.0.1", 10, 1, 10),
    ]


def test_branch_recent_warnings_use_30_day_lookback(feeds_of):
    flags = [
        warning("000001000001", warned=-30),
        warning(
            "000001000002", warned=-31, warn_release_date=day(-2), status_pba_code="C"
        ),
    ]
    summary_df = cases.branch_warning_summary(
        warning_status(feeds_of(warning_flags=flags)["warning_flags"])
    )
    assert collect_sorted_rows(summary_df) == [(day(), "000001", 2, 1, 1, 1)]


def test_first_hop_links_are_distinct_and_at_most_30_batches_old(feeds_of):
    transfers = [
        ("A", -1, 0, 1),
        ("A", -1, 0, 1),
        ("A", 1, -30, 1),
        ("A", 1, -31, 2),
        ("unflagged", 1, 0, 3),
    ]
    postings = [
        posting(
            act_no,
            "90000",
            "A401",
            sign,
            on=offset,
            own_trans_acct=f"{counterparty:012d}",
        )
        for act_no, sign, offset, counterparty in transfers
    ]
    feeds = feeds_of(ledger=postings, warning_flags=[warning("A")])
    links_df = first_hop_links(
        feeds["ledger"], warning_status(feeds["warning_flags"]), day()
    )
    assert collect_sorted_rows(links_df) == [
        (f"{1:012d}", "->", "A", "B"),
        (f"{1:012d}", "<-", "A", "B"),
    ]


def test_only_later_copy_with_different_content_conflicts(spark, feeds_of):
    copies = {
        "first": (b"1", 300),
        "same": (b"1", 200),
        "other": (b"2", 60),
        "unsettled": (b"3", 59),
    }
    files = [
        make_landing_file("S", "warning_flags", f"20260301_{name}.csv", *copy)
        for name, copy in copies.items()
    ]
    conflicts_df = conflicting_copies(spark, feeds_of(landing_files=files).folder)
    assert collect_sorted_rows(conflicts_df, "path", "chosen_path") == [
        (files[2]["path"], files[0]["path"])
    ]


def test_examples_exclude_pending_outcomes_and_weak_band_is_flagged(feeds_of):
    postings = [
        row
        for act_no, offset in (("A", -30), ("B", -30), ("C", -29))
        for row in make_pass_through_postings(act_no, on=offset)
    ]
    feeds = feeds_of(ledger=postings, warning_flags=[warning("A", warned=0)])
    examples_df = bands.build_cashout_examples(
        account_day_flows(with_posting_time(feeds["ledger"])), feeds["warning_flags"]
    )
    assert collect_sorted_rows(examples_df, "warned") == [(False,), (True,)]
    assert collect_sorted_rows(
        bands.evaluate_bands(examples_df, [{"closing": (None, 500)}]),
        "train_days",
        "meets_bar",
    ) == [(2, False)]
