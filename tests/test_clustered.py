"""Tests for the net ledger bucketed by account."""

import pytest
from ledgerwatch.operators.sets import union_all
from ledgerwatch.periods import ALL_DAYS, DateRange
from ledgerwatch.prepare.flows import account_day_flows
from ledgerwatch.prepare.netting import with_posting_time
from ledgerwatch.rules.pairs import batch_cashout_pairs
from ledgerwatch.sinks.clustered import BucketedLedger
from tests.support import (
    count_rows_by_value,
    day,
    make_pass_through_postings,
    list_data_files,
    physical_plan,
    posting,
)

BUCKETS = 3


@pytest.fixture
def net(feeds_of):
    """Return two batches of 30 accounts. In the second, two hot keys each hold about a third of the rows."""
    regular_rows = [
        row
        for offset in (-1, 0)
        for i in range(30)
        for row in make_pass_through_postings(f"{i:012d}", on=offset)
    ]
    skewed_rows = [
        row
        for _ in range(30)
        for act_no in ("000000000007", None)
        for row in make_pass_through_postings(act_no)
    ]
    sparse_id_rows = [
        {**row, "seq_id": row["seq_id"] << 16} for row in regular_rows + skewed_rows
    ]
    return with_posting_time(feeds_of(ledger=sparse_id_rows)["ledger"])


@pytest.fixture
def table(warehouse, net):
    table = warehouse.clustered("net_ledger", BUCKETS)
    table.write_batch(net, ALL_DAYS)
    return table


@pytest.mark.parametrize("by_account", [account_day_flows, batch_cashout_pairs])
def test_per_account_transforms_avoid_shuffle_on_bucketed_data(table, net, by_account):
    bucketed_df, skewed_df = map(by_account, table.parts())
    assert "Exchange" in physical_plan(
        by_account(net)
    ) and "Exchange" not in physical_plan(bucketed_df)
    assert count_rows_by_value(bucketed_df) + count_rows_by_value(
        skewed_df
    ) == count_rows_by_value(by_account(net))


def test_hot_account_is_redistributed_only_in_skewed_batch(table):
    bucketed_df, skewed_df = table.parts()
    assert count_rows_by_value(skewed_df, "table_date", "act_no") == {
        (day(), "000000000007"): 124,
        (day(), None): 120,
    }
    writer_task_ids = {
        file.rpartition("/")[2].split("-")[1] for file in skewed_df.inputFiles()
    }
    assert (
        len(writer_task_ids)
        == len(list_data_files(table.folder(day(-1)).path))
        == BUCKETS
    )
    assert len(table.parts(DateRange.day(day(-1)))) == 1
    assert f"1 out of {BUCKETS}" in physical_plan(
        account_day_flows(bucketed_df.filter("act_no = '000000000007'"))
    )


def test_rerun_in_new_session_overwrites_bucketed_and_skewed_rows_of_its_date_only(
    spark, table, feeds_of
):
    previous_day_files = list_data_files(table.folder(day(-1)).path)
    for catalog_table in spark.catalog.listTables(pattern="ledgerwatch_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")
    corrected_df = feeds_of(
        ledger=[posting(str(i), "90000", "A403", 1) for i in range(20)]
    )["ledger"]
    table.write_batch(with_posting_time(corrected_df), DateRange.day(day()))
    assert count_rows_by_value(union_all(table.parts()), "table_date") == {
        (day(-1),): 120,
        (day(),): 20,
    }
    assert list_data_files(table.folder(day(-1)).path) == previous_day_files


def test_mismatched_bucket_count_is_rejected(table, warehouse, net):
    with pytest.raises(ValueError, match="buckets"):
        BucketedLedger(table.location, BUCKETS + 1).parts()
    with pytest.raises(ValueError, match="buckets"):
        warehouse.table("net_ledger").write_batch(net, ALL_DAYS)
