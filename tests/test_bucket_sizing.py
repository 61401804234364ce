"""Tests that the bucket count of the prebuilt clustered ledgers scales with feed size."""

import os

import pytest

from ledgerwatch import workbench
from ledgerwatch.periods import ALL_DAYS
from ledgerwatch.prepare.netting import with_posting_time
from tests.support import posting, count_shuffled_rows

NUM_ACCOUNTS = 3000


@pytest.fixture
def feeds(feeds_of):
    return feeds_of(
        ledger=[posting(str(i), "090000", "A403", 10) for i in range(NUM_ACCOUNTS)]
    )


def test_bucket_count_scales_with_ledger_size(spark, feeds, monkeypatch):
    expected_buckets = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(
        workbench,
        "LEDGER_BYTES_PER_BUCKET",
        os.path.getsize(feeds.path("ledger")) // expected_buckets + 1,
    )
    (bucketed_df,) = workbench.build_clustered_net_ledger(spark, feeds.folder)
    assert (
        len(bucketed_df.inputFiles()) == expected_buckets
        and bucketed_df.count() == NUM_ACCOUNTS
    )


def test_bucketed_write_shuffles_postings_once(spark, warehouse, feeds):
    net_df = with_posting_time(feeds["ledger"])
    net_df = net_df.withColumn("act_no", (net_df.seq_id % 100).cast("string"))
    assert (
        count_shuffled_rows(
            spark, lambda: warehouse.clustered("net", 3).write_batch(net_df, ALL_DAYS)
        )
        < 1.5 * NUM_ACCOUNTS
    )
