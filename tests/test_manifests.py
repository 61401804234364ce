"""Tests for discovering a feed's batches from its file manifest."""

import os

import pyarrow.parquet as pq
import pytest

from ledgerwatch.sources import batches
from ledgerwatch.sources.feeds import Feeds, DataFrameFeeds
from tests.support import (
    change,
    day,
    make_feed_table,
    list_data_files,
    make_lookup_entry,
)

ROWS = [change("A", "1666", on) for on in (-2, -1, 0, 0)]


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "odd name+é" / "account_changes.parquet"


@pytest.fixture
def look(spark, warehouse, folder):
    return lambda: Feeds(spark, str(folder.parent)).batches(
        "account_changes", warehouse.manifests
    )


def write_feed_file(file, rows):
    file.parent.mkdir(parents=True, exist_ok=True)
    table = make_feed_table("account_changes", rows)
    pq.write_table(
        table.drop_columns("table_date") if "=" in file.parent.name else table, file
    )
    return file


def corrupt_file_content(file):
    """Zero out a file while preserving its size and mtime, so any attempt to reread it fails."""
    original_stat = file.stat()
    file.write_bytes(bytes(original_stat.st_size))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def get_changed_days(before, after):
    return {batch.day for batch in before ^ after}


@pytest.mark.parametrize("partition", ["", "table_date={table_date}"])
def test_each_file_is_read_once_in_flat_and_partitioned_layouts(
    look, folder, warehouse, partition, monkeypatch
):
    monkeypatch.setattr(batches, "FILES_PER_PASS", 2)
    files = [
        write_feed_file(folder / partition.format(**row) / f"{n}.parquet", [row])
        for n, row in enumerate(ROWS)
    ]
    files.append(write_feed_file(files[0].with_name("empty.parquet"), []))
    initial_batches = look()
    manifest_files = list_data_files(warehouse.manifests.path)
    assert get_changed_days(frozenset(), initial_batches) == {day(-2), day(-1), day()}
    for file in files:
        corrupt_file_content(file)
    assert (
        look() == initial_batches
        and list_data_files(warehouse.manifests.path) == manifest_files
    )

    write_feed_file(files[1], [ROWS[1]])
    for copy_name in "ab":
        write_feed_file(
            files[2].with_name(f"{copy_name}.parquet"),
            [{**ROWS[2], "txn_date": day(-50)}],
        )
    updated_batches = look()
    assert get_changed_days(initial_batches, updated_batches) == {day()}
    assert [batch.event_dates for batch in updated_batches - initial_batches] == [
        {day(), day(-50)}
    ]

    files[0].unlink()
    assert get_changed_days(updated_batches, look()) == {day(-2)}


def test_change_detection_ignores_compaction_and_padding_but_detects_value_change(
    spark, look, folder, warehouse
):
    files = [
        write_feed_file(folder / f"{n}.parquet", [row]) for n, row in enumerate(ROWS)
    ]
    uncompacted_batches = look()
    for file in files:
        file.unlink()
    write_feed_file(
        folder / "all.parquet", [{**row, "act_no": " A "} for row in reversed(ROWS)]
    )
    dataframe_feeds = DataFrameFeeds(
        spark, "", {"account_changes": spark.read.parquet(str(folder))}
    )
    assert (
        look()
        == uncompacted_batches
        == dataframe_feeds.batches("account_changes", warehouse.manifests)
    )
    write_feed_file(folder / "all.parquet", [*ROWS[:3], {**ROWS[3], "txm_memo": ""}])
    assert get_changed_days(uncompacted_batches, look()) == {day()}


def test_each_lookup_list_has_separate_batches(feeds_of, warehouse):
    entries = [
        make_lookup_entry("subsidy", "A"),
        make_lookup_entry("partner ", "A"),
        make_lookup_entry("allow_ip", "10", table_date=None),
    ]
    lookup_batches = feeds_of(lookup_lists=entries).batches(
        "lookup_lists", warehouse.manifests
    )
    assert {batch.section: batch.day for batch in lookup_batches} == {
        "subsidy": day(),
        "partner": day(),
        "allow_ip": batches.UNDATED,
    }
