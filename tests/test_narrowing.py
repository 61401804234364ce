"""Tests that rules shuffle only the rows of candidate accounts, regardless of how many other accounts exist."""

import pytest

from ledgerwatch import codes
from ledgerwatch.prepare.netting import with_posting_time
from ledgerwatch.prepare.profiles import account_holders
from ledgerwatch.rules import midnight, probing
from ledgerwatch.storage import materialize
from ledgerwatch.workbench import REPORT_DAY
from tests.support import (
    account,
    change,
    make_lookup_entry,
    posting,
    count_shuffled_rows,
)

UNRELATED_ACCOUNTS = [f"{number:012d}" for number in range(1000)]


@pytest.fixture
def feeds(feeds_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    return feeds_of(
        ledger=[
            *(
                posting(number, "090000", "A403", 10, on=on)
                for number in UNRELATED_ACCOUNTS
                for on in (-1, 0)
            ),
            posting("night", "090000", "A403", 150_000, on=-1),
            posting("night", "100000", "A501", -100_000, on=-1),
            posting("night", "001000", "A501", -50_000),
        ],
        account_master=[account(number, number) for number in UNRELATED_ACCOUNTS],
        lookup_lists=[
            make_lookup_entry("low_income", number) for number in UNRELATED_ACCOUNTS
        ],
    )


@pytest.fixture
def net(feeds):
    return with_posting_time(feeds["ledger"])


@pytest.fixture
def holders(feeds):
    return materialize(
        account_holders(feeds["account_master"], feeds["customer_master"], REPORT_DAY),
        "test",
    )


@pytest.fixture
def flagged(spark):
    """Return a helper that runs a rule, asserts unrelated accounts were not shuffled and returns the flagged accounts."""

    def run_rule(rule, *inputs):
        alerts = []
        assert (
            count_shuffled_rows(
                spark, lambda: alerts.extend(rule(*inputs, REPORT_DAY).collect())
            )
            < len(UNRELATED_ACCOUNTS) / 4
        )
        return [row.act_no for row in alerts]

    return run_rule


def test_midnight_cashout_compares_feeds_only_for_accounts_with_night_withdrawals(
    flagged, net
):
    assert flagged(midnight.midnight_cashout_early, net, net) == ["night"]


def test_band_allowing_zero_night_withdrawals_keeps_all_accounts(net):
    alerts = midnight.midnight_cashout_early(
        net, net, REPORT_DAY, {"night_atm_count": (0, None)}
    )
    assert alerts.count() == len(UNRELATED_ACCOUNTS) + 1


def test_micro_reversals_aggregates_only_candidate_account_postings(
    flagged, feeds, feeds_of
):
    txn_code = min(codes.REVERSED_TRANSFER)
    txn_name = min(codes.REVERSED_TRANSFER_NAMES)
    reversal_feeds = feeds_of(
        ledger=[
            posting(
                "tester", "090000", txn_code, 1, txn_name=txn_name, own_trans_acct=payee
            )
            for payee in "AB"
        ]
    )
    assert flagged(
        probing.micro_reversals, feeds["ledger"].union(reversal_feeds["ledger"])
    ) == ["tester"]


def test_probe_deposit_joins_holders_and_lookup_entries_only_for_probed_accounts(
    flagged, feeds, feeds_of, holders
):
    probe_posting = posting(
        UNRELATED_ACCOUNTS[7],
        "090000",
        codes.PROBE_DEPOSIT,
        1,
        balance=9000,
        txn_memo=codes.PROBE_MEMO,
    )
    net_df = with_posting_time(feeds_of(ledger=[probe_posting])["ledger"])
    assert flagged(probing.probe_deposit, net_df, holders, feeds["lookup_lists"]) == [
        UNRELATED_ACCOUNTS[7]
    ]
