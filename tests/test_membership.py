"""Tests for Bloom filter pre-filtering before exact joins."""

import pytest

from ledgerwatch.operators.membership import BloomFilter, MemberSet
from ledgerwatch.prepare.netting import net_reversals
from ledgerwatch.rules.queries import paired_cashout, virtual_account_drain
from tests.support import count_rows_by_value, count_shuffled_rows


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.mark.parametrize(
    ("max_blocks", "most_mistakes"), [(1 << 20, 400), (16, 180_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_size(
    spark, max_blocks, most_mistakes
):
    bloom_filter = BloomFilter(spark.range(0, 200_000, 10), max_blocks)
    candidates_df, non_members_df = bloom_filter.sift(
        spark.range(200_000).selectExpr("int(id) AS id")
    )
    assert (
        bloom_filter.blocks.count() <= max_blocks
        and non_members_df.filter("id % 10 = 0").isEmpty()
    )
    assert (
        200_000 - non_members_df.count()
        == candidates_df.count()
        <= 20_000 + most_mistakes
    )


@pytest.mark.parametrize("members", ["id % 7 < 2", "false"])
def test_bloom_filtered_joins_match_plain_joins_with_nulls_and_duplicates(
    spark, no_broadcasts, members
):
    df = spark.range(3000).selectExpr(
        "id", "nullif(id % 500, 7) AS key", "nullif(string(id % 4), '1') AS other"
    )
    keys_df = df.filter(members).drop("id")
    member_set = MemberSet(keys_df, "test")
    for filtered_df, join_type in (
        (member_set.keep(df), "left_semi"),
        (member_set.drop(df), "left_anti"),
    ):
        assert count_rows_by_value(filtered_df, "id") == count_rows_by_value(
            df.join(keys_df, keys_df.columns, join_type), "id"
        )


def test_semi_join_shuffles_only_candidate_rows(spark, no_broadcasts):
    df = spark.range(100_000)
    member_set = MemberSet(spark.range(0, 100_000, 100), "test")
    assert 2000 <= count_shuffled_rows(spark, member_set.keep(df).collect) < 2300
