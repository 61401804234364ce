"""End-to-end CLI tests, from archives in a drop folder to exported alerts."""

import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerwatch.cli import main
from tests.deliveries import make_landing_file, make_posting_line
from tests.support import (
    make_pass_through_postings,
    make_feed_table,
    list_data_files,
    find_plaintext_id_columns,
    posting,
    make_request,
    collect_sorted_rows,
    warning,
)

PASS_THROUGH_POSTINGS = [
    ("90000", "A403", "0", "45000"),
    ("91000", "A403", "0", "50000"),
    ("92000", "A501", "1", "60000"),
    ("92500", "A501", "1", "35000"),
]


@pytest.fixture
def run(spark, feeds_of, tmp_path, capsys):
    config = {
        "feeds": feeds_of().folder,
        "warehouse": str(tmp_path / "warehouse"),
        "history_start": "2026-02-28",
        "watchlist_start": "2026-02-28",
        "next_day_exports": ["pass_through"],
    }
    (tmp_path / "desk.json").write_text(json.dumps(config))

    def run_command(command_line: str) -> str:
        main(["--config", str(tmp_path / "desk.json"), *command_line.split()])
        return capsys.readouterr().out

    return run_command


def test_delivered_archive_produces_exported_alert(run, tmp_path):
    lines = [
        make_posting_line(
            txn_time=time, func_code=code, dr_flg=debit_flag, txn_amt=amount
        )
        for time, code, debit_flag, amount in PASS_THROUGH_POSTINGS
    ]
    for site, site_lines, alert_count in (
        ("punctual", lines[:2], 0),
        ("late", lines[2:], 1),
    ):
        file = make_landing_file(
            site, "ledger", "L_20260301.zip", {"POSTINGS": b"\n".join(site_lines)}
        )
        path = tmp_path / "drop" / file["path"]
        path.parent.mkdir(parents=True)
        path.write_bytes(file["content"])
        os.utime(path, (0, 1_000_000))
        assert "loaded" in run(
            f"load 2026-03-01 --feed ledger --drop-folder {tmp_path / 'drop'}"
        )
        assert f"|2026-03-01|{alert_count} " in run(
            "morning 2026-03-01 --model pass_through"
        )

    alerts_csv = (
        tmp_path / "warehouse/exports/pass_through/pass_through_EXPORT_20260302.csv"
    ).read_text()
    assert (
        alerts_csv.splitlines()[1]
        == "2026-03-01,000000000042,0,2,95000,2,95000,95000,1.0,"
    )

    (tmp_path / "q.sql").write_text(
        "SELECT DISTINCT act_no FROM {feeds_ledger} WHERE cpu_date >= :start AND cpu_date < :end"
    )
    options = "--period monthly --name active --table feeds/ledger --decrypt act_no"
    run(f"export 2026-02-01 --sql-file {tmp_path / 'q.sql'} {options}")
    (export_file,) = list_data_files(
        tmp_path / "warehouse/exports/active/period=2026-02-01"
    )
    assert export_file.read_text(encoding="utf-8-sig") == "act_no\n000000000042\n"

    assert run("retention 2028-03-01 --table feeds/ledger").endswith(
        "feeds/ledger/table_date=2026-03-01\n"
    )


@pytest.mark.parametrize(
    "line",
    [
        "monthly",
        "process",
        "sync-notices 2026-03-01",
        "backfill 2026-02-28 --until 2026-03-01 --model small_in_out",
    ],
)
def test_commands_handle_empty_feeds(run, line):
    assert "table_date" in run(line)


def test_stream_resumes_from_previous_run(run, spark, tmp_path):
    inbox = tmp_path / "inbox/early_ledger"
    inbox.mkdir(parents=True)
    for i, row in enumerate(
        [posting("A", "100000", "A403", 5000), posting("A", "101000", "A501", -4000)]
    ):
        pq.write_table(make_feed_table("early_ledger", [row]), inbox / f"{i}.parquet")
        run(f"stream pairs --inbox {inbox.parent}")
    pairs_df = spark.read.parquet(str(tmp_path / "warehouse/streamed/cashout_pairs"))
    assert collect_sorted_rows(pairs_df, "in_amt", "atm_amt") == [(5000, 4000)]


def test_long_report_is_printed_and_saved_without_truncation(run, tmp_path):
    assert (
        run("catch-up 2026-02-28 --until 2027-12-31 --model micro_reversals").count(
            "micro_reversals"
        )
        == 672
    )
    (report_file,) = list_data_files(tmp_path / "warehouse/reports")
    assert report_file.read_text().count("micro_reversals") == 672


def test_check_layout_validates_plain_text_file(run, tmp_path):
    (tmp_path / "postings.txt").write_bytes(
        b"\n".join([make_posting_line(), make_posting_line(), b"too short"])
    )
    assert "|accepted|2    |\n|layout  |1    |" in run(
        f"check-layout ledger {tmp_path / 'postings.txt'}"
    )


def test_poll_loads_nothing_from_empty_drop_folder(run):
    assert "ledger" not in run("poll")


def test_unknown_model_is_rejected(run):
    with pytest.raises(SystemExit):
        run("morning 2026-03-01 --model no_such_list")


def test_encryption_modelling_and_reporting_support_separation_of_duties(
    run, feeds_of, tmp_path, monkeypatch
):
    config = json.loads((tmp_path / "desk.json").read_text())
    feeds = feeds_of(ledger=make_pass_through_postings("000000000042", on=9))
    (tmp_path / "desk.json").write_text(
        json.dumps({**config, "feeds": feeds.folder, "ledger_buckets": 2})
    )
    run("seal")
    (tmp_path / "desk.json").write_text(
        json.dumps({**config, "feeds": "out of reach", "ledger_buckets": 2})
    )
    with monkeypatch.context() as keyless_env:
        keyless_env.delenv("LEDGERWATCH_KEY")
        keyless_env.delenv("LEDGERWATCH_NEXT_KEY")
        assert "|2026-03-01|1 " in run(
            "--keyless morning 2026-03-01 --model pass_through"
        )
        assert "pass_through" not in run("--keyless repair")
    assert not (tmp_path / "warehouse/exports/pass_through").exists()
    run("report 2026-03-01")
    export_file = (
        tmp_path / "warehouse/exports/pass_through/pass_through_EXPORT_20260302.csv"
    )
    assert "2026-03-01,000000000042," in export_file.read_text()


def test_alert_streams_store_only_encrypted_identifiers(run, feeds_of, tmp_path):
    def make_transfer(act_no, offset):
        return make_request(
            act_no,
            offset,
            "10.0.0.1",
            txn_amt=Decimal(5),
            trns_in_bank="822",
            trns_in_act="000000000009",
        )

    config = json.loads((tmp_path / "desk.json").read_text())
    feeds = feeds_of(
        channel_log=[make_transfer("000000000001", 8)],
        warning_flags=[warning("000000000001", 8)],
    )
    (tmp_path / "desk.json").write_text(json.dumps({**config, "feeds": feeds.folder}))
    run("backfill 2026-02-28 --model ip_payee_blacklist")
    postings = make_pass_through_postings("000000000042")
    requests = [make_transfer("000000000042", 9)]
    for feed, rows in (
        ("ledger", postings),
        ("early_ledger", postings),
        ("channel_log", requests),
    ):
        (tmp_path / "inbox" / feed).mkdir(parents=True)
        pq.write_table(
            make_feed_table(feed, rows), tmp_path / "inbox" / feed / "first.parquet"
        )
    for job, output in (
        ("pass-through", "pass_through"),
        ("pairs", "cashout_pairs"),
        ("screen", "blacklist_hits"),
    ):
        run(f"stream {job} --inbox {tmp_path / 'inbox'}")
        assert pq.read_table(tmp_path / "warehouse/streamed" / output).num_rows == 1
    assert find_plaintext_id_columns(tmp_path / "warehouse") == set()
