"""Tests for the missed warnings report on a ledger dominated by unrelated accounts."""

from ledgerwatch.analytics import queries
from tests.support import (
    make_pass_through_postings,
    posting,
    collect_sorted_rows,
    warning,
)


def test_outflows_are_aggregated_only_for_warned_accounts(spark, feeds_of, monkeypatch):
    input_row_counts = []
    original_account_day_flows = queries.account_day_flows

    def spy_account_day_flows(net_df):
        input_row_counts.append(net_df.count())
        return original_account_day_flows(net_df)

    monkeypatch.setattr(queries, "account_day_flows", spy_account_day_flows)
    ledger = [
        *make_pass_through_postings("warned", on=-2),
        *(posting(str(number), "090000", "A501", -10) for number in range(100)),
    ]
    report = queries.missed_warnings(
        spark, feeds_of(ledger=ledger, warning_flags=[warning("warned", 0, -1)]).folder
    )
    assert collect_sorted_rows(report, "act_no", "is_missed", "out_total") == [
        ("warned", False, 95000)
    ] and input_row_counts == [4]
