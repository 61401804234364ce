import gzip
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerwatch.ingest import queries
from ledgerwatch.ingest.files import FileLoader, poll_drop_folder
from ledgerwatch.periods import DateRange
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.sources.feeds import Feeds
from ledgerwatch.sources.layouts import (
    ACCOUNT_MASTER,
    DELIVERIES,
    LEDGER,
    POSTING_LAYOUT,
    WARNING_FLAGS,
    WARNING_LAYOUT,
)
from ledgerwatch.sources.records import read_records
from ledgerwatch.workbench import POLL_TIME
from tests.deliveries import (
    make_account_pieces,
    make_edge_case_files,
    make_landing_file,
    compute_expected_load,
    make_posting_line,
)
from tests.support import (
    assert_matches_specification,
    count_rows_by_value,
    list_data_files,
    collect_sorted_rows,
    write_feeds,
)

MARCH_FIRST = date(2026, 3, 1)


def drop_folder(spark, folder, files):
    return Feeds(spark, write_feeds(folder, landing_files=files))["landing_files"]


@pytest.fixture(scope="module")
def loader(spark, cipher, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    loader = FileLoader(Warehouse(spark, str(folder / "warehouse")), cipher)
    loader.load(drop_folder(spark, folder / "feeds", make_edge_case_files()), POLL_TIME)
    return loader


@pytest.mark.parametrize("delivery", DELIVERIES, ids=lambda delivery: delivery.feed)
def test_edge_case_rows_match_reference(loader, delivery):
    expected = compute_expected_load(make_edge_case_files())[0][delivery.feed]
    assert expected and count_rows_by_value(loader.read(delivery)) == Counter(expected)


def test_edge_case_rejects_and_load_log_match_reference(loader):
    _, rejects, outcomes = compute_expected_load(make_edge_case_files())
    assert Counter(reject[-1] for reject in rejects) == {
        "layout": 20,
        "archive": 6,
        "amount": 5,
        "date": 3,
    }
    assert count_rows_by_value(loader.read_rejects().drop("record")) == Counter(rejects)
    assert count_rows_by_value(loader.handled()) == Counter(outcomes)


def test_incomplete_batch_is_held_back_and_logs_missing_pieces(loader):
    assert collect_sorted_rows(
        loader.log.read().filter("outcome = 'held_back'"), "site", "missing_pieces"
    ) == [("S4", "B,H")]


def test_no_identifier_is_stored_in_plaintext(loader):
    for file in list_data_files(loader.warehouse.root.path):
        if file.suffix == ".gz":
            text = gzip.decompress(file.read_bytes()).decode()
        else:
            text = str(pq.ParquetFile(file).read().to_pylist())
        assert "000000000042" not in text and "A000000001" not in text


def test_rejected_record_can_be_decrypted(loader, cipher):
    rejected_df = loader.read_rejects().filter("feed = 'customer_master'")
    assert set(
        count_rows_by_value(cipher.decrypt_columns(rejected_df, ["record"]), "record")
    ) == {("short〨line",)}


@pytest.mark.parametrize(
    "delivery",
    [delivery for delivery in DELIVERIES if delivery.zipped],
    ids=lambda delivery: delivery.feed,
)
def test_compressed_archive_matches_table(loader, delivery):
    assert count_rows_by_value(loader.archive(delivery).read()) == count_rows_by_value(
        loader.table(delivery).read()
    )


def test_archive_check_detects_altered_rows(spark, warehouse, cipher, tmp_path):
    loader = FileLoader(warehouse, cipher, [ACCOUNT_MASTER])
    loader.load(
        drop_folder(
            spark,
            tmp_path / "feeds",
            make_account_pieces("A") + make_account_pieces("B"),
        ),
        POLL_TIME,
    )
    altered_df = (
        loader.table(ACCOUNT_MASTER)
        .read()
        .filter("site = 'B'")
        .withColumn("brh_no", F.lit("altered"))
    )
    loader.archive(ACCOUNT_MASTER).write_partitions(altered_df)
    assert collect_sorted_rows(loader.check_archive(ACCOUNT_MASTER)) == [
        (MARCH_FIRST, "A", 8, 0),
        (MARCH_FIRST, "B", 8, 16),
    ]


def test_reload_overwrites_only_reloaded_batches(spark, warehouse, cipher, tmp_path):
    def make_ledger_file(site, name, *lines):
        return make_landing_file(site, "ledger", name, {"POSTINGS": b"\n".join(lines)})

    loader = FileLoader(warehouse, cipher, [LEDGER])
    initial_files = [
        make_ledger_file(site, f"L_2026030{n}.zip", make_posting_line(), b"bad")
        for site, n in ("A1", "A2", "B1", "C1")
    ]
    loader.load(drop_folder(spark, tmp_path / "first", initial_files), POLL_TIME)
    reload_files = [
        make_ledger_file("A", "L_20260301.zip", make_posting_line(txn_amt="7")),
        make_ledger_file("A", "L_20260302.zip"),
        make_ledger_file("B", "L_20260301.zip"),
    ]
    loader.load(
        drop_folder(spark, tmp_path / "second", reload_files),
        POLL_TIME,
        DateRange.day(MARCH_FIRST),
    )

    unchanged_batches = [("A", date(2026, 3, 2)), ("C", MARCH_FIRST)]
    expected = [
        ("A", MARCH_FIRST, 7),
        *((*batch, Decimal("12.5")) for batch in unchanged_batches),
    ]
    assert (
        collect_sorted_rows(loader.read(LEDGER), "site", "table_date", "txn_amt")
        == expected
    )
    assert (
        collect_sorted_rows(
            loader.archive(LEDGER).read(), "site", "table_date", "txn_amt"
        )
        == expected
    )
    assert (
        collect_sorted_rows(loader.read_rejects(), "site", "batch_date")
        == unchanged_batches
    )


def test_failed_reload_leaves_table_and_archive_unchanged(
    spark, warehouse, cipher, tmp_path
):
    valid_file = make_landing_file(
        "A", "ledger", "L_20260301.zip", {"POSTINGS": make_posting_line()}
    )
    loader = FileLoader(warehouse, cipher, [LEDGER])
    loader.load(drop_folder(spark, tmp_path / "first", [valid_file]), POLL_TIME)
    tables = [loader.table(LEDGER), loader.archive(LEDGER)]
    files_before = [list_data_files(table.location.path) for table in tables]

    failure_cases = {
        "wrong-password": (
            replace(loader, password_of=lambda feed: "mistyped"),
            valid_file,
        ),
        "cut-off": (loader, {**valid_file, "content": valid_file["content"][:60]}),
    }
    for name, (failing_loader, file) in failure_cases.items():
        failing_loader.load(drop_folder(spark, tmp_path / name, [file]), POLL_TIME)
        assert (
            all(files_before)
            and [list_data_files(table.location.path) for table in tables]
            == files_before
        )
        assert collect_sorted_rows(loader.log.read(), "outcome") == [("failed",)]


def test_new_feed_loads_from_declaration_with_custom_cleaning(
    spark, warehouse, tmp_path
):
    custom_feed = replace(
        WARNING_FLAGS,
        feed="marks",
        extension=".txt",
        layout=replace(WARNING_LAYOUT, separator=","),
    )
    custom_feed = replace(
        custom_feed,
        cleaning=(
            lambda df, day: df.withColumn("warn_date", F.coalesce("warn_date", day)),
        ),
    )
    loader = FileLoader(warehouse, None, [custom_feed])
    loader.load(
        drop_folder(
            spark,
            tmp_path / "feeds",
            [make_landing_file("A", "marks", "20260301.txt", b"1,,,,,,Y")],
        ),
        POLL_TIME,
    )
    assert collect_sorted_rows(loader.read(custom_feed), "act_no", "warn_date") == [
        ("1", MARCH_FIRST)
    ]


def test_batch_is_marked_new_in_only_one_poll(spark, warehouse, tmp_path):
    landing_df = drop_folder(spark, tmp_path / "feeds", make_edge_case_files())
    first_poll = poll_drop_folder(landing_df, warehouse, POLL_TIME).toArrow()
    assert_matches_specification(
        first_poll.drop_columns("is_new"), "landing_batches", str(tmp_path / "feeds")
    )
    assert first_poll["is_new"] == first_poll["is_ready"]
    second_poll = poll_drop_folder(
        landing_df, warehouse, POLL_TIME + timedelta(seconds=1)
    )
    assert collect_sorted_rows(second_poll.filter("is_new"), "site", "batch_date") == [
        ("S1", date(2026, 3, 3))
    ]


def test_plain_fixed_width_files_are_parsed_by_byte_offset(spark, tmp_path: Path):
    (tmp_path / "postings.txt").write_bytes(
        b"\xef\xbb\xbf" + make_posting_line(bnk_id="822") + b"\r\n\ntoo short\n"
    )
    valid_df, rejected_df = read_records(
        spark, str(tmp_path / "postings.txt"), POSTING_LAYOUT
    )
    assert collect_sorted_rows(valid_df, "cpu_date", "txn_name", "bnk_id", "cur") == [
        (date(2026, 2, 28), "跨行轉入", "822", None)
    ]
    assert collect_sorted_rows(rejected_df, "line", "reason") == [
        (b"too short", "layout")
    ]


@pytest.fixture(scope="module")
def sample_by_hand(sample_dir):
    return compute_expected_load(
        pq.read_table(f"{sample_dir}/landing_files.parquet").to_pylist()
    )


def test_sample_ledgers_match_reference(spark, sample_dir, sample_by_hand):
    expected = [
        (*row[:3], feed, *row[3:])
        for feed in ("ledger", "early_ledger")
        for row in sample_by_hand[0][feed]
    ]
    assert count_rows_by_value(queries.ledger_feed_load(spark, sample_dir)) == Counter(
        expected
    )


@pytest.mark.parametrize(
    ("query", "feed"),
    [
        (queries.account_master_load, "account_master"),
        (queries.customer_master_load, "customer_master"),
        (queries.warning_feed_load, "warning_flags"),
    ],
)
def test_other_sample_feeds_match_reference(
    spark, sample_dir, sample_by_hand, query, feed
):
    assert count_rows_by_value(query(spark, sample_dir)) == Counter(
        sample_by_hand[0][feed]
    )


def test_sample_rejects_match_reference(spark, sample_dir, sample_by_hand):
    assert count_rows_by_value(queries.feed_rejects(spark, sample_dir)) == Counter(
        sample_by_hand[1]
    )


def test_sample_archives_restore_every_loaded_batch(spark, sample_dir, sample_by_hand):
    expected = [
        (day, site, row_count, 0)
        for site, feed, day, _, row_count, _ in sample_by_hand[2]
        if feed == "account_master"
    ]
    assert count_rows_by_value(
        queries.archive_restore_check(spark, sample_dir)
    ) == Counter(batch for batch in expected if batch[2])
