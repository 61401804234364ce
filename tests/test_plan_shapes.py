"""Check the physical plan properties that the models need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from ledgerwatch.analytics.queries import balance_chain_breaks
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.plans import catalog
from ledgerwatch.prepare.netting import with_posting_time
from ledgerwatch.rules import midnight
from ledgerwatch.sources.feeds import Feeds
from ledgerwatch.storage import materialize
from ledgerwatch.workbench import REPORT_DAY, open_desk, preview_model
from tests.support import physical_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, -1) AS key", "xxhash64(id) AS load"
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"], how)
    joined_df.collect()
    assert "skew=true" in physical_plan(joined_df)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame materialized to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def test_models_avoid_cartesian_products_single_partitions_and_python_udfs(
    spark, data_root, stored_plans
):
    pipeline = open_desk(spark, str(data_root / "sf0.001"))
    results = pipeline.preview(list(catalog.MODELS.values()), REPORT_DAY)
    plans = [*stored_plans, *map(physical_plan, results.values())]
    assert len(plans) > len(catalog.MODELS)
    for plan in plans:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|SinglePartition|Python|Arrow|Pandas", plan
        ), plan


def test_daily_rule_pushes_down_date_filter_and_prunes_columns(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": 5000})
    plan = physical_plan(
        preview_model(spark, sample_dir, catalog.virtual_account_burst, REPORT_DAY)
    )
    (scan,) = [line for line in plan.splitlines() if "/ledger.parquet" in line]
    assert (
        "GreaterThanOrEqual(table_date,2026-02-20)" in scan
        and "LessThanOrEqual(table_date,2026-02-20)" in scan
    )
    assert not re.search("txn_memo|txn_time|ps_bal", scan.partition("ReadSchema")[2])


def test_aggregation_over_all_postings_uses_hash_aggregate(
    spark, sample_dir, stored_plans
):
    preview_model(spark, sample_dir, catalog.round_amount_cashout, REPORT_DAY)
    assert (
        "HashAggregate" in stored_plans[-1] and "SortAggregate" not in stored_plans[-1]
    )


def test_adjacent_row_lookup_uses_one_shuffle_for_unskewed_keys(spark, sample_dir):
    assert physical_plan(balance_chain_breaks(spark, sample_dir)).count("Exchange") == 1


def test_feed_filter_is_pushed_down_and_matches_padded_values(feeds_of):
    feeds = feeds_of(
        landing_files=[
            {"path": feed, "feed": feed}
            for feed in (" ledger ", "early_ledger", "other")
        ]
    )
    filtered_df = feeds.having("landing_files", "feed", ["ledger"])
    assert (
        "StringContains(feed,ledger)" in physical_plan(filtered_df)
        and filtered_df.count() == 1
    )


@pytest.mark.parametrize("early", [False, True])
def test_midnight_rules_scan_net_ledger_once_without_sort_aggregate(
    spark, sample_dir, stored_plans, early
):
    feeds = Feeds(spark, sample_dir)
    rule = midnight.midnight_cashout_early if early else midnight.midnight_cashout
    net_ledger_df = materialize(with_posting_time(feeds["ledger"]), "net")
    alerts_df = rule(
        net_ledger_df, with_posting_time(feeds["early_ledger"]), REPORT_DAY
    )
    plans = "".join([*stored_plans[1:], physical_plan(alerts_df)])
    assert (
        len(re.findall(r"FileScan parquet \[seq_id[^]]*,ts#", plans)) == 1
        and "SortAggregate" not in plans
    )
