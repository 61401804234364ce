"""Graph operators over an edge list (``node``, ``neighbour``). They run to convergence, with no iteration limit.

Every iteration is materialized to shared scratch storage, which truncates the lineage and limits recomputation
after an executor loss to one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.aggregates import (
    select_distinct,
    select_top_per_key,
    aggregate_by_key,
)
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.storage import materialize, create_scratch_folder, stored_result

_MAX_SHORTCUT_LENGTH = 1 << 24


def build_star_edges(node_values: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Link each ``node`` to the smallest node sharing its value, matching all-pairs connectivity in linear size."""
    node_values = materialize(
        select_distinct(
            node_values.dropna(subset=list(value_columns)), "node", *value_columns
        ),
        "holders",
    )
    hubs = aggregate_by_key(
        node_values, value_columns, neighbour=F.min("node"), size=F.count("*")
    ).filter("size > 1")
    return join_lookup(node_values, hubs, value_columns).select("node", "neighbour")


def _to_undirected_edges(links: DataFrame) -> DataFrame:
    ordered = links.selectExpr(
        "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
    )
    return materialize(ordered.filter("node <> neighbour").distinct(), "links")


def _assign_contraction_groups(links: DataFrame, step: int) -> DataFrame:
    """Assign each node to its grandparent, where a parent is the lowest-ranked of a node and its neighbours.

    Odd steps rank by hash. Even steps rank by id, which contracts a star centred on its smallest node in one step.
    """
    rank_template = f"xxhash64({step}, {{}})" if step % 2 else "0"
    rank_exprs = [
        f"struct({rank_template.format(endpoint)} AS rank, {endpoint} AS id)"
        for endpoint in ("node", "neighbour")
    ]
    candidates = links.selectExpr(
        "explode(array(node, neighbour)) AS node",
        f"least({', '.join(rank_exprs)}) AS offer",
    )
    parents = aggregate_by_key(candidates, ["node"], via="min(offer).id")
    grandparents = parents.selectExpr("node AS via", "via AS group")
    return materialize(
        join_lookup(parents, grandparents, ["via"]).select("node", "group"), "groups"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` linked to another node, with a ``component`` label identifying its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes merge into groups around
    low hashes, and edges are rewritten between the groups. The graph shrinks by a constant factor every
    two steps, even for long chains, and a high-degree node costs only a partial ``min`` aggregation.
    """
    links = _to_undirected_edges(links)
    labels = links.selectExpr("node", "neighbour AS component").limit(0)
    contractions = []
    while not links.isEmpty():
        groups = _assign_contraction_groups(links, step=len(contractions))
        contractions.append(groups)
        half_contracted = links.join(groups, "node").selectExpr(
            "neighbour AS node", "group AS neighbour"
        )
        links = _to_undirected_edges(
            half_contracted.join(groups, "node").selectExpr(
                "group AS node", "neighbour"
            )
        )

    for groups in reversed(contractions):
        relabelled = groups.join(
            labels.withColumnRenamed("node", "group"), "group", "left"
        )
        labels = relabelled.selectExpr(
            "node", "coalesce(component, group) AS component"
        )
    return labels


def _follow_edges(visited: DataFrame, links: DataFrame) -> DataFrame:
    return join_lookup(links, visited, ["node"]).selectExpr(
        "neighbour AS node", "hops + length AS hops", "origin"
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Double shortcut lengths by pointer jumping. Each node has at most one incoming, so the count cannot grow."""
    predecessors = shortcuts.selectExpr("node AS start", "neighbour AS node")
    joined = join_lookup(
        shortcuts.filter(f"length < {_MAX_SHORTCUT_LENGTH}"), predecessors, ["node"]
    )
    return materialize(
        joined.selectExpr("start AS node", "neighbour", "2 * length AS length"),
        "shortcuts",
    )


@stored_result
def nearest_sources(
    links: DataFrame, sources: DataFrame, plain_steps: int = 10
) -> DataFrame:
    """Return each ``node`` reachable from the sources, with its minimum ``hops`` and smallest source at that distance.

    Runs a breadth-first search in which each step writes only the nodes whose result improved. A search that
    exceeds ``plain_steps`` is probably traversing long chains, so it also follows shortcut edges that double
    in length every step. Shortcuts represent real paths, and later steps correct any suboptimal distance.
    Sources are identified and compared by ``origin`` if they have that column, otherwise by ``node``.
    """
    spark = links.sparkSession
    links = materialize(
        links.filter("node <> neighbour").distinct(), "links"
    ).withColumn("length", F.lit(1))
    shortcuts = select_top_per_key(links, ["neighbour"], ["node"])
    folder = create_scratch_folder(spark, "reached")
    origin_column = "origin" if "origin" in sources.columns else "node"
    improved = sources.selectExpr(
        "node", "0 AS hops", f"{origin_column} AS origin"
    ).distinct()
    for step in count():
        improved.write.parquet((folder / str(step)).path)
        reader = spark.read.schema(improved.schema).option("recursiveFileLookup", True)
        frontier = reader.parquet((folder / str(step)).path)
        visited = reader.parquet(folder.path)
        if frontier.isEmpty():
            return _select_nearest_origin(visited)
        candidates = _follow_edges(frontier, links)
        if step >= plain_steps:
            shortcuts = _double_shortcuts(shortcuts)
            candidates = candidates.unionByName(_follow_edges(visited, shortcuts))
        known_distances = visited.selectExpr(
            "node AS known_node", "struct(hops, origin) AS known"
        )
        not_improved = F.expr("node = known_node AND known <= struct(hops, origin)")
        improved = _select_nearest_origin(candidates).join(
            known_distances, not_improved, "left_anti"
        )


def _select_nearest_origin(distances: DataFrame) -> DataFrame:
    return select_top_per_key(distances, ["node"], ["hops", "origin"], lowest=True)
