"""Tests for late, changed and deleted batches. Results must match a fresh run without an explicit rerun."""

from dataclasses import replace
from pathlib import Path

import pytest

from ledgerwatch.periods import ALL_DAYS, DateRange
from ledgerwatch.plans import catalog, jobs
from ledgerwatch.plans.desk import Desk
from ledgerwatch.settings import Settings
from ledgerwatch.sinks.tables import Table
from ledgerwatch.sinks.warehouse import Warehouse
from tests.support import (
    count_rows_by_value,
    day,
    make_pass_through_postings,
    list_data_files,
    posting,
    collect_sorted_rows,
)

WEEK = DateRange(day(-6), day())


@pytest.fixture
def desk_with(feeds_of, warehouse):
    return lambda **rows: Desk(
        feeds_of(**rows), warehouse, Settings(WEEK.first, WEEK.last)
    )


def test_morning_run_requires_batch_unless_forced_and_recomputes_on_arrival(desk_with):
    models = [catalog.net_ledger, catalog.pass_through]
    yesterday_postings = make_pass_through_postings("A", on=-1)
    with pytest.raises(jobs.MissingBatchError):
        jobs.run_morning(desk_with(ledger=yesterday_postings), day(), models)
    forced_report = jobs.run_morning(
        desk_with(ledger=yesterday_postings), day(), models, await_batch=False
    )
    assert collect_sorted_rows(forced_report, "row_count") == [(0,), (0,)]
    complete_report = jobs.run_morning(
        desk_with(ledger=yesterday_postings + make_pass_through_postings("B")),
        day(),
        models,
    )
    assert collect_sorted_rows(complete_report, "list_name", "row_count") == [
        ("net_ledger", 4),
        ("pass_through", 1),
    ]


def test_reversal_is_rematched_to_closer_original_from_late_batch(desk_with):
    earlier_original = posting("A", "080000", "A501", -500, on=-3, loaded=0)
    on_time_postings = [
        earlier_original,
        posting("A", "100000", "A501", 500, txn_name="沖正"),
    ]
    closer_original = posting("A", "090000", "A501", -500, on=-3)
    for ledger, expected in (
        (on_time_postings, []),
        ([*on_time_postings, closer_original], [(earlier_original["seq_id"],)]),
    ):
        (net_df,) = (
            desk_with(ledger=ledger)
            .run([catalog.net_ledger], DateRange.day(day()))
            .values()
        )
        assert collect_sorted_rows(net_df, "seq_id") == expected


def test_catch_up_matches_fresh_run_and_leaves_unaffected_partitions_unchanged(
    spark, desk_with
):
    def get_blocked_rows(report):
        return collect_sorted_rows(report.filter("blocked"), "table_date", "row_count")

    base_postings = [
        row
        for on in (-6, -5, -3, -1, 0)
        for row in make_pass_through_postings(f"steady{on}", on=on)
    ]
    pipeline = desk_with(
        ledger=base_postings + make_pass_through_postings("withdrawn", on=-2)
    )
    assert get_blocked_rows(jobs.catch_up(pipeline, WEEK)) == [(day(-4), 0)] * 7
    assert day(-4) not in pipeline.table(catalog.pass_through).progress.finished()
    assert (
        len(
            count_rows_by_value(
                pipeline.read(catalog.daily_balances, DateRange.day(day(-3)))
            )
        )
        == 3
    )
    unaffected_files = {
        file: mtime
        for file, mtime in list_data_files(pipeline.warehouse.root.path).items()
        if str(day(-5)) in str(file)
    }

    pipeline = desk_with(
        ledger=base_postings + make_pass_through_postings("late", on=-4),
        early_ledger=make_pass_through_postings("steady0", on=-1),
    )
    assert get_blocked_rows(jobs.catch_up(pipeline, WEEK)) == [(day(-2), 0)] * 7
    fresh_pipeline = replace(pipeline, warehouse=Warehouse.scratch(spark))
    jobs.catch_up(fresh_pipeline, WEEK)
    for model in jobs.CATCH_UP_ROUTE:
        assert count_rows_by_value(
            pipeline.read(model, ALL_DAYS)
        ) == count_rows_by_value(fresh_pipeline.read(model, ALL_DAYS))
    exported_csv = "".join(
        file.read_text()
        for file in Path(pipeline.warehouse.exports.path, "pass_through").glob("*.csv")
    )
    assert (
        "late" in exported_csv
        and "withdrawn" not in exported_csv
        and "steady0" not in exported_csv
    )

    files = list_data_files(pipeline.warehouse.root.path)
    assert unaffected_files and unaffected_files.items() <= files.items()
    jobs.catch_up(pipeline, WEEK)
    assert list_data_files(pipeline.warehouse.root.path) == files


def test_rule_reads_only_partitions_with_its_event_dates_including_late_ones(
    desk_with, monkeypatch
):
    probe_postings = [
        posting(number, "100000", "1226", 1, txn_memo="A", loaded=on)
        for number, on in (("A", 0), ("late", 120))
    ]
    other_postings = [
        posting("other", "100000", "A403", 1, on=on) for on in (-30, -1, 1, 60)
    ]
    desk_with(ledger=[probe_postings[0], *other_postings]).run(
        [catalog.probe_deposit], DateRange.day(day())
    )

    scanned_dates, original_read = set(), Table.read

    def spy_read(table, days=ALL_DAYS):
        scanned_dates.update(table.dates(days))
        return original_read(table, days)

    monkeypatch.setattr(Table, "read", spy_read)
    (alerts,) = (
        desk_with(ledger=[*probe_postings, *other_postings])
        .run([catalog.probe_deposit], DateRange.day(day()))
        .values()
    )
    assert collect_sorted_rows(alerts, "act_no") == [("A",), ("late",)]
    assert scanned_dates == {day(), day(120)}
