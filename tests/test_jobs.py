"""Tests for resuming jobs, rerunning them and running incrementally from stored state."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerwatch.periods import ALL_DAYS, DateRange
from ledgerwatch.plans import catalog, jobs
from ledgerwatch.plans.desk import Desk
from ledgerwatch.rules.pairs import PairThresholds, paired_cashout
from ledgerwatch.settings import Settings
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.sources.feeds import Feeds
from tests.support import (
    count_rows_by_value,
    day,
    make_pass_through_postings,
    list_data_files,
    posting,
    make_request,
    collect_sorted_rows,
    warning,
)

TODAY = DateRange.day(day())
SETTINGS = Settings(history_start=day(-3), watchlist_start=day())


@pytest.fixture
def desk_with(feeds_of, warehouse, cipher):
    """Return a factory for pipelines that share one warehouse but each have their own feed data."""
    return lambda **rows: Desk(feeds_of(**rows), warehouse, SETTINGS, cipher)


def test_first_morning_run_needs_no_batch_when_await_batch_is_false(desk_with):
    counts = collect_sorted_rows(
        jobs.run_morning(desk_with(), day(), await_batch=False)
    )
    assert counts == sorted((model.name, day(), 0) for model in catalog.MORNING_LISTS)


def test_failed_morning_run_resumes_without_recomputing_finished_models(desk_with):
    pipeline = desk_with(ledger=make_pass_through_postings("A"))
    models = [catalog.pass_through, catalog.virtual_account_drain]
    invalid_settings = replace(
        SETTINGS, parameters={"pass_through": {"bands": [{"no_such_figure": (0, 1)}]}}
    )
    with pytest.raises(Exception, match="no_such_figure"):
        jobs.run_morning(replace(pipeline, settings=invalid_settings), day(), models)
    assert pipeline.table(catalog.virtual_account_drain).progress.finished() == {day()}
    net_files = list_data_files(pipeline.table(catalog.net_ledger).location.path)

    assert collect_sorted_rows(
        jobs.run_morning(pipeline, day(), models), "list_name", "row_count"
    ) == [
        ("pass_through", 1),
        ("virtual_account_drain", 0),
    ]
    assert (
        net_files
        and list_data_files(pipeline.table(catalog.net_ledger).location.path)
        == net_files
    )
    assert not pipeline.table(catalog.release_score).exists()


def test_corrected_batch_removes_alert_from_table_and_export(desk_with):
    postings = make_pass_through_postings("000000000042")
    models = [catalog.net_ledger, catalog.pass_through]
    pipeline = desk_with(ledger=postings)
    jobs.run_morning(pipeline, day(), models)
    export_path = Path(
        pipeline.warehouse.exports.path,
        "pass_through",
        "pass_through_EXPORT_20260220.csv",
    )
    assert "2026-02-20,000000000042," in export_path.read_text()
    assert (
        count_rows_by_value(pipeline.table(catalog.pass_through).read(), "act_no")
        .keys()
        .isdisjoint({("000000000042",)})
    )

    corrected_pipeline = desk_with(
        ledger=[
            *postings,
            posting("000000000042", "092600", "A501", 35000, txn_name="沖正"),
        ]
    )
    assert collect_sorted_rows(
        jobs.run_morning(corrected_pipeline, day(), models), "row_count"
    ) == [(0,), (3,)]
    assert len(export_path.read_text().splitlines()) == 1


def test_morning_run_excludes_alerts_sent_by_previous_evening_run(desk_with):
    jobs.run_morning(
        desk_with(),
        day(-1),
        [catalog.pass_through, catalog.pass_through_early],
        await_batch=False,
    )
    evening_postings = make_pass_through_postings("sent", on=-1)
    alerts = jobs.run_evening(desk_with(early_ledger=evening_postings), TODAY.shift(-1))
    assert collect_sorted_rows(alerts) == [
        ("pass_through_early", day(-1), "sent", "earlyjob")
    ]

    morning_pipeline = desk_with(
        early_ledger=evening_postings,
        ledger=[
            *make_pass_through_postings("sent", on=-1, loaded=0),
            *make_pass_through_postings("new", on=-1, loaded=0),
        ],
    )
    assert collect_sorted_rows(
        morning_pipeline.run([catalog.pass_through], TODAY)[catalog.pass_through],
        "act_no",
    ) == [("new",)]


def test_backfill_skips_finished_dates_including_empty_ones(desk_with):
    days = DateRange(day(-3), day())
    pipeline = desk_with(
        ledger=[
            row for on in (-3, -1, 0) for row in make_pass_through_postings("A", on=on)
        ]
    )
    no_alert_settings = replace(SETTINGS, parameters={"pass_through": {"bands": []}})
    jobs.backfill(
        replace(pipeline, settings=no_alert_settings), DateRange(day(-3), day(-2))
    )
    jobs.backfill(pipeline, days, days_per_step=3)
    counts = jobs.count_stored_rows(pipeline, [catalog.pass_through], days)
    assert collect_sorted_rows(counts, "table_date", "row_count") == list(
        zip(days, (0, 0, 1, 1))
    )


def test_incremental_runs_of_rolling_models_match_full_run(spark, data_root):
    feeds = Feeds(spark, str(data_root / "sf0.001"))
    start = date(2026, 1, 1)
    rolling_models = [catalog.daily_balances, catalog.ip_payee_blacklist]
    days = DateRange(start, date(2026, 2, 4))
    full_pipeline, incremental_pipeline = (
        Desk(feeds, Warehouse.scratch(spark), Settings(start, start)) for _ in range(2)
    )
    full_pipeline.publish(rolling_models, days)
    for run_date in (date(2026, 1, 20), date(2026, 1, 31), date(2026, 2, 1), days.last):
        incremental_pipeline.run(rolling_models, DateRange.day(run_date))
    for model in rolling_models:
        assert (
            count_rows_by_value(incremental_pipeline.read(model, ALL_DAYS))
            == count_rows_by_value(full_pipeline.read(model, ALL_DAYS))
            != {}
        )


def test_insert_only_models_keep_existing_rows_and_append_only_new_keys(desk_with):
    def make_feed_rows(*account_numbers, num_postings):
        return {
            "ledger": [
                posting(number, "90000", "A403", 1)
                for number in account_numbers
                for _ in range(num_postings)
            ],
            "warning_flags": [warning(number, warned=-1) for number in account_numbers],
            "channel_log": [
                make_request(number, 0, "10.0.0.1", txn_amt=Decimal(1))
                for number in account_numbers
            ],
        }

    models = [catalog.warned_account_history, catalog.ip_payee_blacklist]
    desk_with(**make_feed_rows("A", "gone", num_postings=1)).run(models, TODAY)
    rerun_results = desk_with(**make_feed_rows("A", "B", num_postings=2)).run(
        [catalog.net_ledger, *models], TODAY, rerun=True
    )
    assert count_rows_by_value(
        rerun_results[catalog.warned_account_history], "act_no"
    ) == {("A",): 1, ("gone",): 1, ("B",): 2}
    assert count_rows_by_value(rerun_results[catalog.ip_payee_blacklist], "act_no") == {
        ("A",): 1,
        ("gone",): 1,
        ("B",): 1,
    }


def test_running_model_before_its_start_date_raises(desk_with):
    with pytest.raises(ValueError, match="starts on"):
        desk_with().run([catalog.risky_ip_registry], TODAY.shift(-1))


def test_settings_allow_partial_overrides_and_reject_unknown_parameters():
    settings = replace(
        SETTINGS, parameters={"ok": {"limits": {"min_pairs": 4}}, "typo": {"limit": {}}}
    )
    assert settings.arguments("ok", paired_cashout) == {
        "limits": PairThresholds(min_pairs=4)
    }
    with pytest.raises(ValueError, match="no parameter limit"):
        settings.arguments("typo", paired_cashout)
