"""Test tables where batches from multiple sites share the files of a date partition."""

import pytest

from tests.support import day, list_data_files, collect_sorted_rows


@pytest.fixture
def batches(spark):
    schema = "table_date date, site string, value int"
    return lambda *rows: spark.createDataFrame(
        [(day(offset), *rest) for offset, *rest in rows], schema
    )


@pytest.mark.parametrize("name", ["loaded", "archive/loaded"])
def test_overwriting_or_clearing_batch_preserves_other_batches_in_same_file(
    warehouse, batches, name
):
    table = warehouse.by_site(name)
    table.write_partitions(
        batches(
            (-2, "a", 1), (-1, "a", 1), (0, "a", 1), (0, "b", 1), (0, "", 1), (0, "", 1)
        )
    )
    untouched_files = list_data_files(table.folder(day(-2)).path)
    assert len(list_data_files(table.location.path)) == 3
    table.write_partitions(batches((0, "a", 2)), batches((-1, "a", 0), (0, "b", 0)))
    assert collect_sorted_rows(table.read()) == [
        (day(-2), "a", 1),
        (day(), "", 1),
        (day(), "", 1),
        (day(), "a", 2),
    ]
    assert list_data_files(table.folder(day(-2)).path) == untouched_files


def test_table_partitioned_by_site_keeps_its_layout(warehouse, batches):
    warehouse.table("loaded", ["table_date", "site"]).write_partitions(
        batches((0, "a", 1), (0, "b", 1))
    )
    warehouse.by_site("loaded").write_partitions(batches((0, "a", 2)))
    assert warehouse.by_site("loaded").folder(day()).visible_names() == [
        "site=a",
        "site=b",
    ]
    assert collect_sorted_rows(warehouse.by_site("loaded").read(), "site", "value") == [
        ("a", 2),
        ("b", 1),
    ]
