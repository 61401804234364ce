"""Test the warned-account history for investigators on a ledger where most postings belong to other accounts."""

from ledgerwatch.links.counterparties import warned_account_history
from ledgerwatch.workbench import REPORT_DAY
from tests.support import posting, collect_sorted_rows, count_shuffled_rows, warning


def test_only_warned_account_postings_are_shuffled(spark, feeds_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    ledger = [posting(str(number), "090000", "A403", 10) for number in range(1000)]
    feeds = feeds_of(ledger=ledger, warning_flags=[warning("7", warned=-1)])
    actual = []

    def collect_history():
        actual.extend(
            collect_sorted_rows(
                warned_account_history(
                    feeds["ledger"], feeds["warning_flags"], REPORT_DAY
                ),
                "act_no",
            )
        )

    assert count_shuffled_rows(spark, collect_history) < 100
    assert actual == [("7",)]
