from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerwatch.periods import DateRange
from ledgerwatch.session import run_concurrently
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.storage import materialize, create_scratch_folder, scratch_scope
from tests.support import day, list_data_files, collect_sorted_rows

THREE_DAYS = DateRange(day(-2), day())


@pytest.fixture
def dated(spark):
    schema = "table_date date, key string, value int"
    return lambda *rows: spark.createDataFrame(
        [(day(offset), *rest) for offset, *rest in rows], schema
    )


@pytest.fixture
def table(warehouse, dated):
    table = warehouse.table("list")
    table.write_batch(
        dated((-2, "a", 1), (-1, "b", 1), (0, "c", 1), (1, "outside the batch", 1)),
        THREE_DAYS,
    )
    return table


def test_rerun_overwrites_only_its_date_range_including_empty_dates(table, dated):
    untouched_files = list_data_files(table.folder(day(-2)).path)
    table.write_batch(dated((-1, "new", 2)), DateRange(day(-1), day()))
    assert collect_sorted_rows(table.read()) == [(day(-2), "a", 1), (day(-1), "new", 2)]
    assert table.read(DateRange.day(day())).isEmpty()
    assert list_data_files(table.folder(day(-2)).path) == untouched_files


def test_empty_table_preserves_schema(warehouse, dated):
    warehouse.table("empty").write_batch(dated(), THREE_DAYS)
    assert warehouse.table("empty").read().dtypes == dated().dtypes


def test_failed_write_preserves_existing_rows(table, dated):
    original_rows = collect_sorted_rows(table.read())
    with pytest.raises(Exception, match="made-up failure"):
        failing_expr = F.expr(
            "IF(key = 'y', int(raise_error('made-up failure')), value)"
        )
        table.write_batch(
            dated((-1, "x", 2), (0, "y", 2)),
            THREE_DAYS,
            lambda df: df.withColumn("value", failing_expr),
        )
    assert collect_sorted_rows(table.read()) == original_rows


def test_upsert_and_insert_are_idempotent(table, dated):
    for _ in range(2):
        table.upsert(dated((0, "c", 2), (0, "d", 2)), THREE_DAYS, ["key"])
        table.insert_absent(dated((0, "a", 3), (0, "e", 3)), THREE_DAYS, ["key"])
    assert collect_sorted_rows(table.read(), "key", "value") == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
        ("d", 2),
        ("e", 3),
    ]


def test_write_rejects_plaintext_in_encrypted_column(warehouse, dated, cipher):
    table = warehouse.table("protected")
    table.write_batch(cipher.encrypt_columns(dated((0, "a", 1)), ["key"]), THREE_DAYS)
    with pytest.raises(ValueError, match="key"):
        table.write_batch(dated((0, "a", 1)), THREE_DAYS)


def test_overwrites_only_specified_partitions_even_with_special_characters(
    warehouse, dated
):
    table = warehouse.table("by_site", ["table_date", "key"])
    sites = ["007", "a/b=c%20", "x y*", "kept"]
    initial_df = dated(*((0, site, 1) for site in sites))
    table.write_partitions(initial_df, initial_df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(initial_df)
    table.write_partitions(dated((0, "007", 2)), initial_df.filter("key <> 'kept'"))
    assert collect_sorted_rows(table.read(), "key", "value") == [
        ("007", 2),
        ("kept", 1),
    ]


def test_purge_deletes_all_expired_rows_without_rewriting_files(spark, dated):
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table("long")
    table.write_batch(
        dated((-60, "december", 1), (-20, "january", 1), (-19, "february", 1)),
        DateRange(day(-60), day()),
    )
    february_files = list_data_files(table.folder(day(-19)).path)
    for _ in range(2):
        for expired_folder in warehouse.existing_table("long").apply_retention(
            date(2028, 1, 1), years=2
        ):
            expired_folder.discard()
    assert collect_sorted_rows(spark.read.parquet(table.location.path), "key") == [
        ("february",)
    ]
    assert list_data_files(table.location.path) == february_files


def test_retention_hides_expired_partitions_from_earlier_run_and_returns_their_folders(
    table, warehouse
):
    files = list_data_files(table.location.path)
    reopened_table = warehouse.existing_table("list")
    assert reopened_table.apply_retention(date(2028, 1, 31)) == []
    assert reopened_table.apply_retention(date(2028, 2, 1)) == [
        table.folder(table_date) for table_date in THREE_DAYS
    ]
    assert warehouse.table("list").read().isEmpty()
    with pytest.raises(PermissionError):
        table.folder(day()).discard()
    assert list_data_files(table.location.path) == files


def test_write_rejects_folder_containing_unmanaged_data(warehouse, dated):
    dated((0, "theirs", 1)).write.partitionBy("table_date").parquet(
        (warehouse.root / "taken").path
    )
    with pytest.raises(ValueError, match="other data"):
        warehouse.table("taken").write_batch(dated(), THREE_DAYS)


def test_progress_persists_latest_status_per_date(warehouse):
    progress = warehouse.table("list").progress
    week = DateRange(day(-6), day())
    assert progress.unfinished([day(-6), day()]) == {day(-6), day()}
    progress.finish(DateRange(day(-5), day(-1)))
    progress.reopen(DateRange.day(day(-3)))
    assert warehouse.table("list").progress.unfinished(week) == {
        day(-6),
        day(-3),
        day(),
    }


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 3
    assert all(
        str(Path(checkpoint_dir.removeprefix("file:"))) in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def files_exist(df):
        return all(
            Path(file.removeprefix("file:")).exists() for file in df.inputFiles()
        )

    outer_df = materialize(spark.range(3), "test")
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, [lambda: materialize(spark.range(3), "test")]
        )
        assert files_exist(scoped_df)
    assert (
        files_exist(outer_df)
        and not files_exist(scoped_df)
        and files_exist(materialize(spark.range(3), "test"))
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "test")
