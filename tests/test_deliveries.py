"""Tests for the pipeline from delivered files to alerts."""

from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

from ledgerwatch.ingest.files import FileLoader
from ledgerwatch.plans import catalog
from ledgerwatch.plans.deliveries import summarize_listed_accounts, run_deliveries
from ledgerwatch.plans.desk import Desk
from ledgerwatch.plans.queries import delivery_to_alerts_run
from ledgerwatch.settings import Settings
from ledgerwatch.sources.layouts import DELIVERIES, WARNING_FLAGS
from ledgerwatch.workbench import POLL_TIME
from tests.deliveries import make_account_pieces, make_landing_file, make_posting_line
from tests.support import (
    count_rows_by_value,
    make_pass_through_postings,
    list_data_files,
    find_plaintext_id_columns,
    collect_sorted_rows,
)

MARCH_FIRST = date(2026, 3, 1)


def test_load_preserves_blanks_and_reports_rules_skipped_for_missing_columns(
    feeds_of, warehouse, cipher
):
    payers = ["00000000000A", "00000000000B"]
    payee = "000000000077"
    lines = [
        make_posting_line(
            act_no=payer, func_code="A401", dr_flg="1", own_trans_acct=payee
        )
        for payer in payers
    ]
    flags_csv = "\n".join(f"{payer}|B||B|20260101||Y" for payer in payers)
    files = [
        make_landing_file(
            "S1", "ledger", "L_20260301.zip", {"POSTINGS": b"\n".join(lines)}
        ),
        make_landing_file("S1", "warning_flags", "W_20260301.csv", flags_csv.encode()),
        *make_account_pieces("S1"),
    ]
    feeds = feeds_of(
        landing_files=files, ledger=make_pass_through_postings("000000000042", on=9)
    )
    pipeline = Desk(feeds, warehouse, Settings(MARCH_FIRST, MARCH_FIRST), cipher)

    run_deliveries(pipeline, feeds["landing_files"], POLL_TIME)
    report_df = summarize_listed_accounts(pipeline)
    assert collect_sorted_rows(report_df.drop("table_date", "ocup_code")) == [
        *(("net_ledger", payer, 1, Decimal("12.5"), "", "B") for payer in payers),
        ("net_ledger", "000000000042", 4, 190000, None, None),
        ("pass_through", "000000000042", 1, None, None, None),
        ("shared_counterparties", payee, 1, None, None, None),
    ]
    assert collect_sorted_rows(
        warehouse.table("skipped_rules").read(), "rule_name", "missing_column"
    ) == [
        ("first_hop_counterparties", "txn_type"),
        ("probe_deposit", "txn_memo"),
        ("virtual_account_burst", "is_102_act"),
        ("virtual_account_drain", "is_102_act"),
    ]
    assert (
        "000000000042"
        in Path(
            warehouse.exports.path, "pass_through/pass_through_EXPORT_20260301.csv"
        ).read_text()
    )
    assert find_plaintext_id_columns(warehouse.root.path) == set()

    files_before_rerun = list_data_files(warehouse.root.path)
    run_deliveries(pipeline, feeds["landing_files"], POLL_TIME)
    assert list_data_files(warehouse.root.path) == files_before_rerun


def test_backlog_loads_three_dates_per_poll_oldest_first(feeds_of, warehouse):
    files = [
        make_landing_file(site, "warning_flags", f"W_2026020{n}.csv", b"1||||||Y")
        for n in range(1, 6)
        for site in "AB"
    ]
    loader = FileLoader(warehouse, None, [WARNING_FLAGS])
    landing_df = feeds_of(landing_files=files)["landing_files"]
    for num_loaded_dates in (3, 5):
        loader.load_new(landing_df, POLL_TIME)
        assert count_rows_by_value(loader.read(WARNING_FLAGS), "table_date") == {
            (date(2026, 2, n + 1),): 2 for n in range(num_loaded_dates)
        }
