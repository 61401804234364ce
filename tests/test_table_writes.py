"""Test that large tables are written without a shuffle and to a small number of compact files."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from ledgerwatch.periods import ALL_DAYS, DateRange
from ledgerwatch.plans import catalog
from ledgerwatch.plans.desk import Desk
from ledgerwatch.settings import Settings
from ledgerwatch.sinks.tables import can_write_without_shuffle
from ledgerwatch.sources.feeds import DataFrameFeeds
from ledgerwatch.storage import materialize
from tests.support import account, day, list_data_files, posting, count_shuffled_rows

FEBRUARY = DateRange(date(2026, 2, 1), day())
SETTINGS = Settings(FEBRUARY.first, FEBRUARY.first)


def test_date_clustered_feed_is_encrypted_and_netted_without_shuffle(
    spark, warehouse, cipher, feeds_of
):
    postings = [
        posting(f"{n:012d}", "090000", "A403", 10, on=-days_ago)
        for days_ago in range(16)
        for n in range(300)
    ]
    feeds = feeds_of(ledger=postings)
    clustered_df = feeds["ledger"].repartitionByRange(
        spark.sparkContext.defaultParallelism, "seq_id"
    )
    clustered_feeds = DataFrameFeeds(
        spark, feeds.folder, {"ledger": materialize(clustered_df, "test")}
    )
    pipeline = Desk(clustered_feeds, warehouse, SETTINGS, cipher)
    assert (
        count_shuffled_rows(spark, lambda: pipeline.run([catalog.net_ledger], FEBRUARY))
        < len(postings) / 4
    )
    assert pipeline.read(catalog.net_ledger, FEBRUARY).count() == len(postings)


@pytest.mark.parametrize(
    ("offset", "expected"), [("id DIV 100", True), ("id % 100", False)]
)
def test_write_skips_shuffle_only_when_rows_are_clustered_by_date(
    spark, offset, expected
):
    df = spark.range(
        0, 10_000, numPartitions=max(spark.sparkContext.defaultParallelism, 8)
    )
    assert (
        can_write_without_shuffle(
            df.selectExpr(f"DATE'2026-01-01' + int({offset}) AS table_date"), ALL_DAYS
        )
        == expected
    )


def test_forward_filled_balances_are_not_shuffled_per_day(spark, warehouse, feeds_of):
    pipeline = Desk(
        feeds_of(account_master=[account(f"{n:012d}", "A") for n in range(200)]),
        warehouse,
        SETTINGS,
    )
    assert (
        count_shuffled_rows(
            spark, lambda: pipeline.publish([catalog.daily_balances], FEBRUARY)
        )
        < 200 * 4
    )
    assert pipeline.read(catalog.daily_balances, FEBRUARY).count() == 200 * len(
        FEBRUARY
    )


def test_files_are_sorted_by_account_and_compressed(spark, warehouse):
    table = warehouse.table("list")
    table.write_batch(
        spark.range(90).selectExpr(
            f"DATE'{day()}' AS table_date", "string(id % 9) AS act_no"
        ),
        FEBRUARY,
    )
    (file,) = map(pq.ParquetFile, list_data_files(table.location.path))
    assert file.read()["act_no"].to_pylist() == [str(n // 10) for n in range(90)]
    assert file.metadata.row_group(0).column(0).compression == "ZSTD"
