"""Compare the operators with brute-force results, using low-cardinality random data with many ties and nulls."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import (
    aggregates,
    filters,
    graphs,
    joins,
    merges,
    sequences,
    sets,
)
from tests.support import count_rows_by_value, collect_sorted_rows


def generate_random_events(seed, size, keys=("hot", "hot", "hot", "cold", "other")):
    rng = random.Random(seed)
    timestamps = [datetime(2026, 2, 20, 9, 0, second) for second in range(6)]
    return [
        (
            rng.choice(keys),
            rng.choice([*timestamps, None]),
            seq_id,
            *rng.choices(["x", "y", "", None], k=3),
        )
        for seq_id in rng.sample(range(-size, size), size)
    ]


EVENT_SCHEMA = (
    "key string, ts timestamp_ntz, seq_id bigint, a string, b string, c string"
)


@pytest.mark.parametrize("id_block", [1, 64, sequences.ID_BLOCK_SIZE])
def test_next_and_previous_rows_are_found_across_id_blocks(spark, id_block):
    events = generate_random_events(1, 400)
    ordered = sorted(
        events, key=lambda event: (event[0], event[1] or datetime.min, event[2])
    )
    next_ids = {
        row[2]: next_row[2]
        for row, next_row in zip(ordered, ordered[1:])
        if row[0] == next_row[0]
    }
    previous_ids = {next_id: seq_id for seq_id, next_id in next_ids.items()}

    df = sequences.with_next_row(
        spark.createDataFrame(events, EVENT_SCHEMA), ["key"], ["seq_id"], id_block
    )
    df = sequences.with_previous_row(df, ["key"], ["seq_id"], id_block)
    actual = count_rows_by_value(
        df.selectExpr("seq_id", "next.seq_id AS next", "previous.seq_id AS previous")
    )
    assert actual == Counter(
        (event[2], next_ids.get(event[2]), previous_ids.get(event[2]))
        for event in events
    )


@pytest.mark.parametrize("candidate_count", [12, 200])
def test_nearest_prior_matches_brute_force_ranking(spark, candidate_count):
    keys = ("hot", "hot", "cold", None)
    probes = generate_random_events(2, 200, keys)
    candidates = generate_random_events(3, candidate_count, keys)
    expected = set()
    for key, ts, _, *attrs in probes:
        ranked = [
            (
                other_ts,
                sum(
                    left is not None and left == right
                    for left, right in zip(attrs, other_attrs)
                ),
                seq_id,
            )
            for other_key, other_ts, seq_id, *other_attrs in candidates
            if key and key == other_key and ts and other_ts and other_ts <= ts
        ]
        if ranked:
            expected.add((key, ts, *attrs, *max(ranked)))

    matched_df = sequences.match_nearest_prior(
        *(spark.createDataFrame(rows, EVENT_SCHEMA) for rows in (probes, candidates)),
        ["key"],
        "abc",
    )
    actual_df = matched_df.selectExpr(
        "key", "ts", *"abc", "match.ts AS at", "match.agreement", "match.seq_id"
    )
    assert count_rows_by_value(actual_df) == Counter(expected)


def test_global_row_number_is_consecutive_across_range_partitions(spark):
    df = spark.range(5000).selectExpr("id", "id % 3 AS weight")
    numbered_df = sequences.with_global_row_number(
        df, [F.desc("weight"), "id"], "position"
    )
    sorted_ids = sorted(range(5000), key=lambda row_id: (-(row_id % 3), row_id))
    assert collect_sorted_rows(numbered_df, "position", "id") == list(
        enumerate(sorted_ids, start=1)
    )
    assert sequences.with_global_row_number(df.limit(0), ["id"], "position").isEmpty()


def generate_random_graph(seed):
    """Return the nodes and edges of a graph with a long chain, a hub, random edges, a self-loop and a duplicate edge."""
    rng = random.Random(seed)
    nodes = [f"n{number:03d}" for number in rng.sample(range(400), 400)]
    chain = list(zip(nodes[:25], nodes[1:26]))
    random_edges = [tuple(rng.sample(nodes[100:], 2)) for _ in range(170)]
    return nodes, [
        *chain,
        *((nodes[30], node) for node in nodes[31:100]),
        *random_edges,
        (nodes[27], nodes[27]),
        chain[0],
    ]


def test_connected_components_match_union_find(spark):
    _, edges = generate_random_graph(4)
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    actual = defaultdict(list)
    for row in graphs.connected_components(
        spark.createDataFrame(edges, "node string, neighbour string")
    ).collect():
        actual[row.component].append(row.node)
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(component)
        for component in set(component_by_node.values())
        if len(component) > 1
    )


def test_star_edge_count_is_linear_for_widely_shared_value(spark):
    nodes_df = spark.range(3000).selectExpr(
        "string(id) AS node", "IF(id < 2000, 'agency', NULL) AS value"
    )
    assert graphs.build_star_edges(nodes_df, ["value"]).count() == 2000


@pytest.mark.parametrize("plain_steps", [0, 10])
def test_nearest_sources_match_bellman_ford(spark, plain_steps):
    nodes, edges = generate_random_graph(5)
    edges += [
        (nodes[25], nodes[13]),
        (nodes[14], nodes[17]),
        *zip(nodes[130:400], nodes[399:129:-1][7:]),
    ]
    sources = [nodes[12], nodes[26], nodes[30], *nodes[100:130]]
    best = {source: (0, source) for source in sources}
    for _ in nodes:
        for src, dst in edges:
            if src in best:
                candidate = (best[src][0] + 1, best[src][1])
                best[dst] = min(best.get(dst, candidate), candidate)

    edges_df = spark.createDataFrame(edges, "node string, neighbour string")
    reached_df = graphs.nearest_sources(
        edges_df, spark.createDataFrame(zip(sources * 2), "node string"), plain_steps
    )
    assert collect_sorted_rows(reached_df) == sorted(
        (node, *nearest) for node, nearest in best.items()
    )


def test_nearest_sources_traverses_thousand_edge_chain(spark):
    chain_df = spark.range(1000).selectExpr("id AS node", "id + 1 AS neighbour")
    reached_df = graphs.nearest_sources(
        chain_df, chain_df.filter("node = 0"), plain_steps=1
    )
    assert collect_sorted_rows(reached_df) == [(node, node, 0) for node in range(1001)]


def test_scd2_bulk_and_incremental_merges_produce_same_versions(spark):
    rng = random.Random(6)
    months = [date(2026, month, 1) for month in range(1, 5)]
    snapshots = [
        (key, month, rng.choice(["x", "x", "", None]))
        for key in range(80)
        for month in months
        if rng.random() < 0.8
    ]
    expected = []
    for key, month, value in snapshots:
        valid_to = dict(zip(months, months[1:])).get(month)
        if expected and (expected[-1][0], *expected[-1][2:]) == (key, month, value):
            month = expected.pop()[1]
        expected.append((key, month, valid_to, value))

    snapshots_df = spark.createDataFrame(
        snapshots, "key int, table_date date, value string"
    )
    assert count_rows_by_value(
        merges.merge_scd2(None, snapshots_df, months, ["key"], ["value"])
    ) == Counter(expected)
    closed_dfs, open_df = [], None
    for month in months:
        merged_df = merges.merge_scd2(
            open_df,
            snapshots_df.filter(F.col("table_date") == month),
            [month],
            ["key"],
            ["value"],
        )
        closed_dfs.append(merged_df.filter("valid_to IS NOT NULL"))
        open_df = merged_df.filter("valid_to IS NULL")
    assert count_rows_by_value(sets.union_all([*closed_dfs, open_df])) == Counter(
        expected
    )


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, value string")


def test_upsert_and_insert_match_keys_null_safely(table):
    old_df = table(("a", "old"), (None, "old"), ("b", "old"))
    new_df = table(("a", "new"), (None, "new"), ("c", "new"))
    assert collect_sorted_rows(merges.upsert_by_key(old_df, new_df, ["key"])) == [
        (None, "new"),
        ("a", "new"),
        ("b", "old"),
        ("c", "new"),
    ]
    assert collect_sorted_rows(merges.insert_if_absent(old_df, new_df, ["key"])) == [
        (None, "old"),
        ("a", "old"),
        ("b", "old"),
        ("c", "new"),
    ]


def test_membership_joins_ignore_duplicate_and_null_lookup_keys(table):
    df = table(("a", "1"), ("b", "2"), (None, "3"))
    members_df = table(("a", ""), ("a", ""), (None, ""))
    assert collect_sorted_rows(joins.semi_join(df, members_df, ["key"])) == [("a", "1")]
    assert collect_sorted_rows(joins.anti_join(df, members_df, ["key"])) == [
        (None, "3"),
        ("b", "2"),
    ]
    assert collect_sorted_rows(
        joins.with_membership_flag(df, members_df, ["key"], "on"), "key", "on"
    ) == [
        (None, False),
        ("a", True),
        ("b", False),
    ]


def test_watchlist_join_keeps_duplicates_and_salts_hot_keys(table):
    df = table(*[("hot", "copy")] * 101, ("hot", None), ("cold", "x"), (None, "x"))
    watchlist_df = table(("hot", "1"), ("hot", "2"), (None, "3")).withColumnRenamed(
        "value", "entry"
    )
    matched_df = joins.match_watchlist(df, watchlist_df, ["key"], salts=16)
    assert count_rows_by_value(matched_df, "value", "entry") == {
        ("copy", "1"): 101,
        ("copy", "2"): 101,
        (None, "1"): 1,
        (None, "2"): 1,
    }
    assert len(count_rows_by_value(matched_df.select(F.spark_partition_id()))) > 4


def test_coalesce_updates_keeps_last_non_null_value(table):
    base_df = table(("a", "0"), ("b", "0"))
    update_dfs = [
        table(("a", "1"), ("b", "1")),
        table(("a", "2"), ("b", None), ("c", "2")),
    ]
    assert collect_sorted_rows(
        joins.coalesce_updates(base_df, update_dfs, ["key"])
    ) == [("a", "2"), ("b", "1")]
    assert collect_sorted_rows(
        joins.coalesce_updates(base_df, update_dfs, ["key"], "full")
    )[-1] == ("c", "2")


def test_allowlist_prefixes_match_whole_octets(spark):
    ips_df = spark.createDataFrame(
        zip(["192.0.2.1", "192.0.2.10", "10.1.2.3", "10.11.2.3", "::1", ".5", None]),
        "ip string",
    )
    allowlist_df = spark.createDataFrame(
        zip(["192.0.2.1", "10.1", "10.1", "", None]), "entry string"
    )
    assert collect_sorted_rows(joins.drop_allowed_ips(ips_df, allowlist_df)) == [
        (None,),
        (".5",),
        ("10.11.2.3",),
        ("192.0.2.10",),
        ("::1",),
    ]


def test_group_aggregates_are_joined_to_every_row(table):
    df = table(("a", "x"), ("a", "x"), ("a", "y"), ("b", None), (None, "y"))
    df = joins.with_group_distinct_count(
        joins.with_group_flag(df, ["key"], "value = 'y'", "has_y"),
        ["key"],
        "value",
        "n",
    )
    assert count_rows_by_value(df, "key", "has_y", "n") == {
        ("a", True, 2): 3,
        ("b", False, 0): 1,
        (None, False, 0): 1,
    }


def test_select_top_per_key_ranks_nulls_lowest(table):
    df = table(("a", "x"), ("a", None), ("a", "y"))
    assert collect_sorted_rows(
        aggregates.select_top_per_key(df, ["key"], ["value"])
    ) == [("a", "y")]
    assert collect_sorted_rows(
        aggregates.select_top_per_key(df, ["key"], ["value"], lowest=True)
    ) == [("a", None)]


def test_concat_distinct_round_trips_through_explode_members(table):
    df = table(("a", "y"), ("a", "x"), ("a", "x"), ("b", None))
    concatenated_df = aggregates.aggregate_by_key(
        df, ["key"], all=aggregates.concat_distinct("value", "|")
    )
    assert collect_sorted_rows(concatenated_df) == [("a", "x|y"), ("b", "")]
    assert collect_sorted_rows(
        sets.explode_members(concatenated_df, "all", "value", "|")
    ) == [("a", "x"), ("a", "y")]


def test_concatenated_members_are_sorted_across_chunks(table):
    rng = random.Random(8)
    members = ["".join(rng.choices("0!帳", k=rng.randint(1, 11))) for _ in range(500)]
    df = table(*(("hot", member) for member in [*members, None]))
    assert collect_sorted_rows(
        aggregates.concat_members_by_key(df, ["key"], "value", ",", "all")
    ) == [("hot", ",".join(sorted({*members})))]


def test_filter_by_bands_requires_all_bounds_of_any_band(spark):
    df = spark.createDataFrame(
        [(1, 5), (2, 6), (9, 0), (9, None), (None, 0)], "x int, y int"
    )
    filtered_df = filters.filter_by_bands(
        df, [{"x": (1, 2), "y": (None, 5)}, {"x": (9, None)}]
    )
    assert collect_sorted_rows(filtered_df) == [(1, 5), (9, None), (9, 0)]
    assert filters.filter_by_bands(df, []).isEmpty()
