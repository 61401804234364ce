from decimal import Decimal

import pytest

from ledgerwatch.links import counterparties
from ledgerwatch.periods import DateRange
from ledgerwatch.plans import catalog
from ledgerwatch.plans.desk import Desk
from ledgerwatch.prepare.netting import with_posting_time
from ledgerwatch.prepare.warnings import warning_status
from ledgerwatch.settings import Settings
from tests.support import (
    change,
    day,
    make_lookup_entry,
    posting,
    make_request,
    collect_sorted_rows,
    warning,
)

TODAY = DateRange.day(day())


def make_payment(payer, payee, on=0, bank="700"):
    return posting(
        payer,
        "100000",
        "A401",
        -100,
        on=on,
        own_trans_acct=f"{payee:012d}",
        bnk_id=bank,
    )


def make_transfer(account_number, on, ip="10.0.0.1", **overrides):
    return make_request(
        account_number,
        on,
        ip,
        **{
            "txn_amt": Decimal(5),
            "trns_in_bank": "822",
            "trns_in_act": "9",
            **overrides,
        },
    )


def test_first_hop_requires_two_warned_sources_or_only_controlled_sources(
    feeds_of, warehouse
):
    payers_by_payee = {1: "B1 B2 C1", 2: "C1 C2", 3: "B1 C1 C2", 4: "B1 B1", 5: "C1"}
    feeds = feeds_of(
        ledger=[
            make_payment(payer, payee)
            for payee, payers in payers_by_payee.items()
            for payer in payers.split()
        ],
        warning_flags=[
            warning(name, status_pba_code=name[0]) for name in ("B1", "B2", "C1", "C2")
        ],
        lookup_lists=[make_lookup_entry("partner", f"{5:012d}")],
    )
    pipeline = Desk(feeds, warehouse, Settings(day(), day()))
    (result_df,) = pipeline.preview([catalog.first_hop_counterparties], TODAY).values()
    assert collect_sorted_rows(result_df, "pattern", "sources") == [
        ("BB", "B_B1/B_B2/C_C1"),
        ("C", "C_C1"),
        ("CC", "C_C1/C_C2"),
    ]


def test_lookback_windows_include_start_date_and_exclude_earlier_dates(feeds_of):
    ledger = [make_payment("A", -on, on, "822") for on in (-29, -30, -89, -90, 1)]
    ledger += [make_payment(payer, -on, on) for payer in "AB" for on in (-179, -180)]
    feeds = feeds_of(
        ledger=ledger,
        warning_flags=[warning("A", warned=-1), warning("B")],
        account_changes=[change("A", "1666", 0)],
    )
    net_df = with_posting_time(feeds["ledger"])

    assert collect_sorted_rows(
        counterparties.partner_bank_referrals(net_df, feeds["account_changes"], TODAY),
        "payee",
    ) == [(f"{29:012d}",)]
    history_df = counterparties.warned_account_history(
        net_df, feeds["warning_flags"], TODAY
    )
    assert collect_sorted_rows(history_df, "cpu_date") == [
        (day(-89),),
        (day(-30),),
        (day(-29),),
    ]
    recent_transfers_df = counterparties.recent_dealings(net_df, TODAY.reach_back(365))
    shared_df = counterparties.shared_counterparties(
        recent_transfers_df, net_df, warning_status(feeds["warning_flags"]), day()
    )
    assert collect_sorted_rows(shared_df, "counterparty", "marked_count") == [
        (f"{179:012d}", 2)
    ]
