"""Test that tasks scanning the warning feed do not buffer its rows, regardless of row group size."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerwatch.links import queries
from ledgerwatch.plans import catalog
from ledgerwatch.prepare.warnings import warning_status
from ledgerwatch.sources.feeds import Feeds
from tests.support import make_request, warning

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def folder(feeds_of):
    flags = [
        warning(number, offset)
        for number in ("kept", "lifted")
        for offset in (-2, -2, -1)
    ]
    flags += [warning("lifted", offset, warned=-3, warn_mark="") for offset in (-2, -1)]
    transfer_fields = {"txn_amt": 5, "trns_in_bank": "822", "trns_in_act": "payee"}
    log = [
        make_request(number, -5, "10.0.0.1", **transfer_fields)
        for number in ("kept", "lifted")
    ]
    return feeds_of(warning_flags=flags, channel_log=log).folder


@contextmanager
def configured(spark, options):
    """Temporarily set Spark session options, restoring their original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture
def rows_of_shuffling_tasks(spark, monkeypatch):
    partition_sizes = []
    df_class = type(spark.range(0))
    original_repartition = df_class.repartition

    def record_and_repartition(df, *keys):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_repartition(df, *keys)

    monkeypatch.setattr(df_class, "repartition", record_and_repartition)
    return partition_sizes


def test_warnings_are_not_materialized_when_shuffle_does_not_buffer(spark, folder):
    with configured(spark, {SHUFFLE_PARTITIONS_CONF: "200"}):
        [file] = warning_status(Feeds(spark, folder)["warning_flags"]).inputFiles()
    assert file.endswith("/warning_flags.parquet")
