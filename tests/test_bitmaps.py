"""Tests for exact distinct counts over a rolling window."""

import random
from ledgerwatch.periods import ALL_DAYS, DateRange
from ledgerwatch.plans import catalog
from ledgerwatch.plans.desk import Desk
from ledgerwatch.settings import Settings
from ledgerwatch.sinks.tables import Table
from tests.support import day, posting, warning


def test_shared_counterparties_update_incrementally_and_include_late_arriving_records(
    feeds_of, warehouse, monkeypatch
):
    def payment(payer, on, loaded=None):
        return posting(
            payer,
            "100000",
            "A401",
            -100,
            on=on,
            loaded=loaded,
            own_trans_acct="mule",
            bnk_id="700",
        )

    scanned_dates, original_parts = set(), Table.parts

    def spy_parts(table, days=ALL_DAYS):
        scanned_dates.update(
            table.dates(days) if table.location.path.endswith("net_ledger") else ()
        )
        return original_parts(table, days)

    def get_flagged_count(run_day, ledger_rows):
        scanned_dates.clear()
        flag_rows = [
            warning(payer, day_offset)
            for day_offset in (0, 1, 2)
            for payer in ("old", "steady", "new", "late")
        ]
        feeds = feeds_of(
            ledger=ledger_rows, warning_flags=[*flag_rows, warning("marked later", 2)]
        )
        pipeline = Desk(feeds, warehouse, Settings(day(), day()))
        (shared_counterparties_df,) = pipeline.run(
            [catalog.shared_counterparties], DateRange.day(day(run_day))
        ).values()
        return shared_counterparties_df.first().marked_count

    monkeypatch.setattr(Table, "parts", spy_parts)
    ledger_rows = [
        payment("old", -179),
        payment("steady", -179),
        payment("steady", -5),
        payment("marked later", -100),
    ]
    assert get_flagged_count(0, ledger_rows) == 2
    ledger_rows += [payment("new", 1), payment("steady", 1)]
    assert get_flagged_count(1, ledger_rows) == 2 and scanned_dates == {day(1)}
    ledger_rows += [payment("late", -60, loaded=2)]
    assert get_flagged_count(2, ledger_rows) == 4 and scanned_dates == {day(2)}
    assert get_flagged_count(1, ledger_rows) == 3 and scanned_dates == {day(2)}
    assert get_flagged_count(
        2, [row for row in ledger_rows if row["act_no"] != "new"]
    ) == 3 and scanned_dates == {day(1), day(2)}
