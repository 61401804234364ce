"""Test each rule at its default thresholds with hand-computed hits and near misses. Accounts are named by test case."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from ledgerwatch.periods import DateRange
from ledgerwatch.plans import catalog
from ledgerwatch.plans.desk import Desk
from ledgerwatch.settings import Settings
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.sources.feeds import Feeds
from tests.support import (
    account,
    change,
    make_customer,
    day,
    make_pass_through_postings,
    make_lookup_entry,
    posting,
    warning,
    write_feeds,
)

MIGRANT_CUSTOMER_FIELDS = {"id_type": "2", "ocup_code": "73", "nation_code": "VN"}
VIRTUAL_ACCOUNT_FIELDS = {"bnk_id": "805", "is_102_act": "1"}
DORMANT = "小額帳戶久未往來"


class RuleCaseBuilder:
    def __init__(self):
        self.feeds = defaultdict(list)

    def add(self, number, ledger=(), holder=None, **feeds):
        if holder is not None:
            customer_id = f"A{len(self.feeds['customer_master']):09d}"
            self.feeds["account_master"].append(
                account(number, customer_id, pba_int_code=holder.get("plan", "0"))
            )
            self.feeds["customer_master"].append(make_customer(customer_id, **holder))
        for name, rows in {"ledger": ledger, **feeds}.items():
            self.feeds[name].extend(rows)


def same_day_cases(cases):
    cases.add("drain", make_pass_through_postings("drain"), {})
    cases.add(
        "drain-at-limit",
        make_pass_through_postings("drain-at-limit", closing=Decimal("1000.99")),
        {},
    )
    cases.add(
        "drain-too-full", make_pass_through_postings("drain-too-full", closing=1001), {}
    )
    cases.add(
        "drain-overdrawn",
        make_pass_through_postings("drain-overdrawn", closing=-20),
        {"plan": "3"},
    )
    cases.add(
        "drain-migrant",
        make_pass_through_postings("drain-migrant"),
        MIGRANT_CUSTOMER_FIELDS,
    )
    cases.add(
        "drain-sent",
        make_pass_through_postings("drain-sent"),
        MIGRANT_CUSTOMER_FIELDS,
        early_ledger=make_pass_through_postings("drain-sent", on=-1),
    )
    cases.add(
        "drain-sent-before",
        make_pass_through_postings("drain-sent-before"),
        MIGRANT_CUSTOMER_FIELDS,
    )
    cases.add(
        "drain-sent-before",
        early_ledger=make_pass_through_postings("drain-sent-before", on=-2),
    )
    reversal = posting("drain-reversed", "092600", "A501", 35000, txn_name="沖正")
    cases.add(
        "drain-reversed",
        [*make_pass_through_postings("drain-reversed"), reversal],
        MIGRANT_CUSTOMER_FIELDS,
    )
    cases.add(
        "quick",
        make_pass_through_postings("quick", last_time="093059", on=-1),
        account_changes=[change("quick", "1666", -365)],
    )
    cases.add(
        "quick",
        [
            posting("quick", "220000", "A501", -100, on=-2),
            posting("quick", "215959", "A501", -9, on=-2),
        ],
    )
    cases.add(
        "quick-too-slow",
        make_pass_through_postings("quick-too-slow", last_time="093100", on=-1),
    )


def midnight_cases(cases):
    def make_daily_limit_postings(number, offset):
        return [
            posting(number, "100000", "A403", 100000, on=offset),
            posting(number, "110000", "A501", -90000, on=offset),
        ]

    for number, time in (
        ("night", "10000"),
        ("night-too-late", "010001"),
        ("night-no-time", "0:30"),
    ):
        cases.add(
            number,
            [
                *make_daily_limit_postings(number, -2),
                posting(number, time, "A501", -5000, 5000, on=-1, loaded=0),
            ],
        )
    cases.add(
        "night-sent",
        [
            *make_daily_limit_postings("night-sent", -2),
            posting("night-sent", "0", "A501", -5000, on=-1),
        ],
    )
    shared_posting = posting("night-evening", "003000", "A501", -5000, 4000)
    tied_posting = {
        **posting("night-evening", "003000", "A501", -1000, 3000),
        "seq_id": -1,
    }
    cases.add(
        "night-evening",
        [*make_daily_limit_postings("night-evening", -1), shared_posting],
        early_ledger=[shared_posting, tied_posting],
    )


def pair_cases(cases):
    def make_pairs(number, deposit, withdrawal=30000, late_hours=()):
        times = {
            hour: f"{hour}2001" if hour in late_hours else f"{hour}2000"
            for hour in (10, 11, 12)
        }
        deposits = [posting(number, f"{hour}0000", "A403", deposit) for hour in times]
        return deposits + [
            posting(number, time, "A501", -withdrawal) for time in times.values()
        ]

    cases.add("pair", make_pairs("pair", 30100), {})
    cases.add("pair-even", make_pairs("pair-even", 30085), {})
    cases.add(
        "pair-two-small", make_pairs("pair-two-small", 30100, late_hours=[12]), {}
    )
    cases.add(
        "pair-two-large",
        make_pairs("pair-two-large", 45100, 45000, late_hours=[12]),
        {},
    )
    cases.add(
        "pair-listed",
        make_pairs("pair-listed", 30100),
        {},
        lookup_lists=[make_lookup_entry("early_listed", "pair-listed")],
    )
    cases.add("pair-no-holder", make_pairs("pair-no-holder", 30100))
    for number, time, holder in (
        ("small", "103059", MIGRANT_CUSTOMER_FIELDS),
        ("small-late", "103100", MIGRANT_CUSTOMER_FIELDS),
        ("small-local", "101000", {}),
    ):
        cases.add(
            number,
            [
                posting(number, "100059", "A503", 4000),
                posting(number, time, "A501", -4000),
            ],
            holder,
        )


def probing_cases(cases):
    def make_micro_reversals(number, payees, balance):
        return [
            posting(
                number,
                "100000",
                "B402",
                1,
                balance,
                txn_name="跨行沖轉",
                own_trans_acct=payee,
            )
            for payee in payees
        ]

    cases.add("micro", make_micro_reversals("micro", ["1", None, ""], 4999))
    cases.add(
        "micro-too-full", make_micro_reversals("micro-too-full", ["1", "2"], 5000)
    )
    cases.add(
        "micro-one-payee", make_micro_reversals("micro-one-payee", ["1", " 1"], 0)
    )

    def make_probe(number, balance, time="100000"):
        return [posting(number, time, "1226", 1, balance, txn_memo="A ")]

    cases.add("probe", make_probe("probe", 3000))
    cases.add(
        "probe-too-full",
        make_probe("probe-too-full", "3000.01")
        + make_probe("probe-too-full", 1, "110000"),
        {},
    )
    cases.add(
        "probe-migrant", make_probe("probe-migrant", 9000), MIGRANT_CUSTOMER_FIELDS
    )
    cases.add(
        "probe-poor",
        make_probe("probe-poor", 9000),
        lookup_lists=[make_lookup_entry("low_income", "probe-poor")] * 2,
    )
    cases.add(
        "probe-no-balance",
        make_probe("probe-no-balance", None),
        MIGRANT_CUSTOMER_FIELDS,
    )

    for number, debits in (
        ("virtual", [3000, 3000, 2950]),
        ("virtual-two", [4500] * 2),
        ("virtual-low", [3000, 3000, 2949]),
    ):
        transfers = [
            posting(number, "110000", "B402", -amount, **VIRTUAL_ACCOUNT_FIELDS)
            for amount in debits
        ]
        cases.add(number, [posting(number, "100000", "A403", 10000), *transfers])


def senior_cases(cases):
    def add_case(number, birth_date="19661231", second_amount=100000, **feeds):
        withdrawals = [
            posting(number, "100000", "A501", -amount, 3000000, on=offset)
            for offset, amount in ((-3, 100000), (-2, second_amount), (-1, 100000))
        ]
        cases.add(
            number,
            withdrawals,
            {"birth_date": birth_date, "hand_tel": "0900000000", "email": ""},
            **feeds,
        )

    add_case(
        "senior-hit01",
        account_changes=[
            change("senior-hit01", "1610", offset, hand_tel=f"09{offset + 50}")
            for offset in (-20, -5, 1)
        ],
    )
    add_case("senior-young", birth_date="19670101")
    add_case("senior-no-such-day", birth_date="19600231")
    add_case("senior-short", second_amount=Decimal("99999.99"))
    add_case(
        "senior-told",
        lookup_lists=[
            make_lookup_entry("notified", "senior-told", -9, event_date=day(-2))
        ],
    )


def release_cases(cases):
    def add_case(
        number,
        second_event_offset=-3,
        holder=MIGRANT_CUSTOMER_FIELDS,
        model_score=None,
        memo=None,
        **feeds,
    ):
        changes = [
            change(number, "1604", -5, "115959"),
            change(number, "1679", -5, txm_memo="RELEASE", apply_code="1"),
            change(number, "1603", -4, txm_memo="explained"),
            change(number, "1604", -3),
            change(number, "1605", second_event_offset, txn_brh="000002"),
        ]
        ratios = dict.fromkeys(
            (
                "out_amt_atm_sum_div_7d_180d",
                "amt_sum_div_7d_180d",
                "in_amt_sum_div_7d_180d",
            ),
            0.9,
        )
        scores = [
            {
                "act_no": number,
                "table_date": day(-2),
                "act_fraud_score": model_score,
                **ratios,
            }
        ]
        control_entries = [
            make_lookup_entry("last_control", number, memo=memo, event_date=day(-9))
        ]
        cases.add(
            number,
            make_pass_through_postings(number),
            holder,
            account_changes=changes,
            model_scores=scores,
            lookup_lists=control_entries,
            **feeds,
        )

    add_case("release-85", model_score=70)
    add_case("release-80", second_event_offset=-2, model_score=69.9)
    add_case(
        "release-70",
        second_event_offset=-2,
        holder={},
        model_score=69.9,
        warning_flags=[warning("release-70")],
    )
    add_case(
        "release-70-dormant",
        second_event_offset=-2,
        holder={},
        model_score=69.9,
        memo=DORMANT,
    )


@pytest.fixture(scope="module")
def alerts(spark, tmp_path_factory):
    """Return ``alerts(rule, prefix, *columns)``, which looks up a rule's report-date alerts by account prefix."""
    cases = RuleCaseBuilder()
    folder = tmp_path_factory.mktemp("rules")
    for add_cases in (
        same_day_cases,
        midnight_cases,
        pair_cases,
        probing_cases,
        senior_cases,
        release_cases,
    ):
        add_cases(cases)
    feeds = Feeds(spark, write_feeds(folder / "feeds", **cases.feeds))
    pipeline = Desk(
        feeds,
        Warehouse(spark, str(folder / "warehouse")),
        Settings(date(2026, 2, 15), day()),
    )
    rules = [
        model
        for model in catalog.MODELS.values()
        if ".rules." in model.build.__module__
    ]
    alerts_by_rule = {
        model.name: df.collect()
        for model, df in pipeline.run(rules, DateRange.day(day())).items()
    }

    def get_alerts(rule, prefix, *columns):
        matches = {
            row[1]: tuple(row[name] for name in columns)
            for row in alerts_by_rule[rule]
            if row[1].startswith(prefix)
        }
        return matches if columns else set(matches)

    return get_alerts


def test_pass_through_truncates_cents_clamps_overdrafts_and_suppresses_only_previous_evening_alerts(
    alerts,
):
    assert alerts("pass_through", "drain", "closing") == {
        "drain": (500,),
        "drain-at-limit": (1000,),
        "drain-overdrawn": (0,),
        "drain-migrant": (500,),
        "drain-sent-before": (500,),
    }


def test_segment_cashout_uses_holder_band_and_suppresses_all_evening_alerts(alerts):
    assert alerts("segment_cashout", "drain", "age", "out_ratio") == {
        "drain-migrant": (36, 1.0)
    }


def test_round_amount_cashout_flags_foreign_holders_without_suppression(alerts):
    assert alerts("round_amount_cashout", "drain") == {
        "drain-migrant",
        "drain-sent",
        "drain-sent-before",
    }


def test_rapid_cashout_excludes_payroll_and_high_balance_accounts(alerts):
    hits = (
        "drain",
        "drain-at-limit",
        "drain-migrant",
        "drain-sent",
        "drain-sent-before",
    )
    assert alerts("rapid_cashout", "drain", "gap_minutes", "atm_pct") == dict.fromkeys(
        hits, (20.0, 100.0)
    )


def test_quick_withdrawal_counts_minute_boundaries_and_previous_night_withdrawals(
    alerts,
):
    assert alerts("quick_withdrawal", "quick", "night_cash_count", "last_warned") == {
        "quick": (1, day(-365))
    }


def test_midnight_cashout_window_ends_at_1am_and_suppresses_evening_alerts(alerts):
    assert alerts("midnight_cashout", "night", "first_day", "night_balance") == {
        "night": (day(-2), 5000)
    }


def test_midnight_cashout_early_deduplicates_across_feeds_and_prefers_evening_postings_on_ties(
    alerts,
):
    metrics = alerts(
        "midnight_cashout_early",
        "night",
        "night_atm_count",
        "night_atm_total",
        "night_balance",
    )
    assert metrics == {"night-evening": (2, 6000, 3000)}


def test_paired_cashout_requires_three_pairs_or_two_large_pairs(alerts):
    assert alerts("paired_cashout", "pair", "pair_count") == {
        "pair": (3,),
        "pair-two-large": (2,),
    }


def test_small_in_out_flags_migrant_workers_within_thirty_minute_boundaries(alerts):
    assert alerts("small_in_out", "small") == {"small"}


def test_micro_reversals_count_distinct_payees_with_null_as_blank(alerts):
    assert alerts("micro_reversals", "micro", "counterparty_count") == {"micro": (2,)}


def test_probe_deposit_evaluates_only_first_probe_per_day(alerts):
    expected = {"probe": (False,), "probe-migrant": (False,), "probe-poor": (True,)}
    assert alerts("probe_deposit", "probe", "is_low_income") == expected


def test_virtual_account_ratios_are_rounded_to_two_decimals_before_comparison(alerts):
    assert alerts("virtual_account_burst", "virtual", "out_ratio") == {
        "virtual": (0.9,)
    }
    assert alerts("virtual_account_drain", "virtual") == {"virtual", "virtual-two"}


def test_senior_alerts_use_latest_phone_number_of_current_month(alerts):
    assert alerts("senior_max_withdrawals", "senior", "phone", "email") == {
        "senior-hit01": ("0945", None)
    }


def test_release_scores_count_only_risky_events_since_release(alerts):
    expected = {
        "release-85": (85, 2),
        "release-80": (80, 2),
        "release-70": (70, 2),
        "release-70-dormant": (70, 2),
    }
    assert alerts("release_score", "release", "score", "event_count") == expected
    assert alerts("release_score_high", "release", "release_date") == {
        "release-85": (day(-5),)
    }


def test_dormant_accounts_are_escalated_at_lower_score(alerts):
    assert alerts("released_repeat_alert", "release") == {
        "release-85",
        "release-80",
        "release-70-dormant",
    }


def test_triage_does_not_email_dormant_or_inactive_accounts(alerts):
    assert alerts("model_score_triage", "release", "action") == {
        "release-85": ("CONTROL",),
        "release-80": ("EMAIL",),
    }
