"""Test which outputs late-arriving or changed auxiliary feeds invalidate, and what the repair job corrects."""

from dataclasses import replace
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerwatch.periods import DateRange
from ledgerwatch.plans import catalog, jobs
from ledgerwatch.plans.desk import Desk
from ledgerwatch.settings import Settings
from ledgerwatch.sources.batches import UNDATED
from tests.support import (
    day,
    list_data_files,
    make_lookup_entry,
    make_request,
    collect_sorted_rows,
    warning,
)

TODAY = DateRange.day(day())


@pytest.fixture
def desk_with(feeds_of, warehouse, cipher):
    return lambda **feed_rows: Desk(
        feeds_of(**feed_rows), warehouse, Settings(day(-3), day(-3)), cipher
    )


def make_transfer(account_number, day_offset, ip):
    return make_request(
        account_number,
        day_offset,
        ip,
        txn_amt=Decimal(5),
        trns_in_bank="822",
        trns_in_act="9",
    )


def test_trace_picks_up_late_login_or_allowlist_without_explicit_rerun(desk_with):
    def get_report_types(**late_feeds):
        pipeline = desk_with(warning_flags=[warning("A", warned=-1)], **late_feeds)
        (trace_df,) = pipeline.run([catalog.trace_ip_device], TODAY).values()
        return [
            report_type
            for (report_type,) in collect_sorted_rows(trace_df, "report_type")
        ]

    log = [make_request("A", -40, "10.0.0.1", device_id="phone", table_date=day(5))]
    assert get_report_types() == []
    assert get_report_types(channel_log=log) == ["B_DEVICE", "B_IP", "SHARED_IP"]
    allowlist = [make_lookup_entry("allow_ip", "10.0", table_date=None)]
    assert get_report_types(channel_log=log, lookup_lists=allowlist) == [
        "B_DEVICE",
        "SHARED_IP",
    ]


def test_repair_removes_and_reports_stale_entries_kept_by_daily_job(desk_with):
    models = [catalog.ip_payee_blacklist, catalog.blacklisted_ip_transfers]
    flags = [warning("A", offset) for offset in (-2, 0)]
    other_transfers = [
        make_transfer(account_number, 0, "mistaken") for account_number in "BC"
    ]
    desk_with(
        warning_flags=flags,
        channel_log=[*other_transfers, make_transfer("A", -2, "mistaken")],
    ).run(models, TODAY)
    pipeline = desk_with(
        warning_flags=flags,
        channel_log=[*other_transfers, make_transfer("A", -2, "true")],
    )
    assert collect_sorted_rows(
        pipeline.run(models, TODAY)[catalog.ip_payee_blacklist], "ip"
    ) == [("mistaken",), ("true",)]

    assert collect_sorted_rows(jobs.repair_lists(pipeline)) == [
        ("blacklisted_ip_transfers", day(), "B", 1, 0, 1, 0),
        ("blacklisted_ip_transfers", day(), "C", 1, 0, 1, 0),
        ("ip_payee_blacklist", day(), "A", 2, 1, 1, 0),
    ]
    files = list_data_files(pipeline.warehouse.root.path)
    assert (
        jobs.repair_lists(pipeline).isEmpty()
        and list_data_files(pipeline.warehouse.root.path) == files
    )
