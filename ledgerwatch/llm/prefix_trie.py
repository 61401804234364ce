"""Conversation prefix trie, used to measure the savings from prefix caching or deduplication.

1. Each stored turn gets a fingerprint of the prefix ending at that turn, and a *reference* used to look up its text.
2. A *fork* inherits its first turns from a base conversation. Its fingerprints are products of the base's head and its
   own suffix, so reconstructed conversations are never materialized.
3. Prefixes are grouped into nodes by fingerprint. If a node's members reference different stored turns, the texts are
   compared. Equal last turns and fingerprints imply equal parent fingerprints, so this verifies the entire prefix.
4. A node's *owner* is its lowest ``conv_id``. A conversation shares nodes with lower ids down to some depth and owns
   the rest of its path. Subtree metrics are therefore sums over a node's members and need no tree traversal.

Nodes use partial aggregation regardless of their member count, and long conversations are scanned in blocks of turns.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.fingerprints import PRIME, Fingerprints
from ledgerwatch.llm.tasks import Columns, map_batches
from ledgerwatch.operators.aggregates import (
    count_where,
    select_top_per_key,
    aggregate_by_key,
)
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.sets import union_all
from ledgerwatch.storage import materialize, scratch_scope, stored_result

log = logging.getLogger(__name__)

_ID_BUCKET_BITS = 10
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie stored as two tables, both identifying nodes by the fingerprint column ``node``.

    Attributes:
        nodes: One row per node, with its lowest ``conv_id``, ``depth``, ``parent_conv_id`` (null for the root),
            ``n_convs``, ``n_children``, and its subtree's ``n_leaves`` and ``saved_tokens`` (words saved by sharing).
        ends: One row per ``conv_id``, with that conversation's terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def _with_tie_breaker(turns: DataFrame) -> DataFrame:
    """Add ``tie`` (role and text) for turns with a duplicate turn number, so only those texts need sorting."""
    turn_counts = aggregate_by_key(
        turns, [F.struct("conv_id", "turn").alias("tied")], uses="count(*)"
    )
    duplicate_keys = materialize(
        turn_counts.filter("uses > 1").select("tied"), "tied_turns"
    )
    flagged = turns.join(
        duplicate_keys, F.struct("conv_id", "turn") == F.col("tied"), "left"
    )
    return flagged.withColumn(
        "tie", F.when(F.col("tied").isNotNull(), F.struct("role", "text"))
    )


def _compute_stored_prefixes(
    turns: DataFrame, prints: Fingerprints, block_turns: int
) -> DataFrame:
    """Return each turn's reference (``conv_id``, ``turn``, ``digest``) and its cumulative ``prefix`` fingerprint."""
    digest = prints.digest("role", "text").alias("digest")
    block = F.expr(f"turn DIV {block_turns} AS block")
    digests = _with_tie_breaker(turns).select("conv_id", "turn", "tie", digest, block)
    block_window = Window.partitionBy("conv_id", "block").orderBy("turn", "tie")
    block_prefixes = prints.with_running_product(
        digests, "digest", block_window, "prefix"
    )
    is_last = F.lead("conv_id").over(block_window).isNull()
    block_prefixes = materialize(
        block_prefixes.withColumn("is_last", is_last).drop("tie"), "prefixes"
    )

    blocks = block_prefixes.filter("is_last").select("conv_id", "block", "prefix")
    blocks = prints.with_running_product(
        blocks, "prefix", Window.partitionBy("conv_id").orderBy("block"), "through"
    )
    carries = blocks.filter("through.depth > prefix.depth").withColumn(
        "carry", prints.quotient("through", "prefix")
    )
    carries = materialize(carries.select("conv_id", "block", "carry"), "carries")
    with_carry = block_prefixes.join(carries, ["conv_id", "block"], "left")
    prefix = F.when(F.col("carry").isNull(), F.col("prefix")).otherwise(
        prints.product("carry", "prefix")
    )
    return with_carry.select(
        "conv_id", "turn", "digest", "is_last", prefix.alias("prefix")
    )


def _resolve_fork_heads(prefixes: DataFrame, forks: DataFrame) -> DataFrame:
    """Return the turns each ``fork`` has ``inherited`` from its base, along with its own turns that they replace.

    The join key includes the bit length of the depth, so a short head is never joined to the rest of a long base.
    """
    head_keys = forks.selectExpr(
        "conv_id AS fork",
        "head",
        "stack(2, true, base_id, false, conv_id) AS (inherited, conv_id)",
    ).withColumn("digits", F.expr("explode(sequence(1, length(bin(head))))"))
    bucketed_prefixes = prefixes.withColumn(
        "digits", F.expr("length(bin(prefix.depth))")
    )
    heads = join_lookup(head_keys, bucketed_prefixes, ["conv_id", "digits"]).filter(
        "prefix.depth <= head"
    )
    return materialize(
        heads.select("fork", "inherited", "conv_id", "turn", "digest", "prefix"),
        "heads",
    )


@stored_result
def _steps(
    turns: DataFrame, forks: DataFrame, prints: Fingerprints, block_turns: int
) -> DataFrame:
    """Return one row per reconstructed conversation and ``node``, with the path ``length`` and stored ``last`` turn."""
    prefixes = _compute_stored_prefixes(turns, prints, block_turns)
    heads = _resolve_fork_heads(prefixes, forks)
    own_prefixes = prefixes.withColumn("fork", F.col("conv_id"))
    fork_points = aggregate_by_key(
        union_all(
            [heads, own_prefixes.filter("is_last"), forks.selectExpr("conv_id AS fork")]
        ),
        ["fork"],
        new_head=F.coalesce(
            F.expr("max(IF(inherited, prefix, NULL))"), prints.identity
        ),
        old_head=F.coalesce(
            F.expr("max(IF(NOT inherited, prefix, NULL))"), prints.identity
        ),
        stored="coalesce(max(IF(inherited IS NULL, prefix.depth, NULL)), 0)",
    )
    adjustments = fork_points.withColumn(
        "graft", prints.quotient("new_head", "old_head")
    )
    adjustments = adjustments.selectExpr(
        "fork", "graft", "old_head.depth AS cut", "stored + graft.depth AS length"
    )
    adjustments = materialize(adjustments, "grafts")

    paths = join_lookup(
        union_all([heads.filter("inherited"), own_prefixes]), adjustments, ["fork"]
    )
    paths = paths.filter("inherited OR prefix.depth > cut")
    node = F.when(F.col("inherited"), F.col("prefix")).otherwise(
        prints.product("graft", "prefix")
    )
    turn_steps = paths.select(
        "fork",
        "length",
        node.alias("node"),
        F.struct("conv_id", "turn", "digest").alias("last"),
    )
    root_steps = adjustments.select("fork", "length", prints.identity.alias("node"))
    return union_all([turn_steps, root_steps]).withColumnRenamed("fork", "conv_id")


@stored_result
def _shared_steps(steps: DataFrame) -> DataFrame:
    """Return the steps whose node has multiple members, with the node's ``owner`` and ``longest`` member length.

    A node is flagged ``doubtful`` (needs a collision check) unless all its members reference the same stored turn.
    """
    digest_fields = [
        f"last.digest.{name}" for name in steps.schema["node"].dataType.names
    ]
    reference_exprs = ["last.conv_id", "last.turn", "isnull(last.turn)", *digest_fields]
    references_differ = " OR ".join(
        f"min({expr}) < max({expr})" for expr in reference_exprs
    )
    nodes = aggregate_by_key(
        steps,
        ["node"],
        members="count(*)",
        owner="min(conv_id)",
        longest="max(length)",
        doubtful=references_differ,
    )
    return join_lookup(
        steps,
        materialize(nodes.filter("members > 1").drop("members"), "shared_nodes"),
        ["node"],
    )


def _has_collision(
    shared_steps: DataFrame, turns: DataFrame, prints: Fingerprints
) -> bool:
    """Return whether any node's members reference stored turns that differ in role or text."""
    with scratch_scope(shared_steps.sparkSession):
        references = materialize(
            shared_steps.filter("doubtful").select("node", "last").distinct(),
            "references",
        )
        matched_turns = turns.join(
            references, F.expr("conv_id = last.conv_id AND turn <=> last.turn")
        )
        texts = matched_turns.filter(
            prints.digest("role", "text") == F.col("last.digest")
        ).select("node", "role", "text")
        return (
            not texts.distinct().groupBy("node").count().filter("count > 1").isEmpty()
        )


def _aggregate_nodes(steps: DataFrame, shared_steps: DataFrame) -> DataFrame:
    non_owner_depth = "IF(owner < conv_id, node.depth, NULL)"
    branch_points = aggregate_by_key(
        shared_steps,
        ["conv_id"],
        parts_at=f"max({non_owner_depth})",
        parts_from=f"max_by(owner, {non_owner_depth})",
        shared_words=f"max_by(node.words, {non_owner_depth})",
        ends_inside="bool_or(node.depth = length AND (owner < conv_id OR longest > length))",
    )
    members = join_lookup(steps, branch_points, ["conv_id"], "left").fillna(
        {"parts_at": -1, "ends_inside": False}
    )
    parent_id = "CASE WHEN node.depth - 1 > parts_at THEN conv_id WHEN node.depth > 0 THEN parts_from END"
    saved_words = "shared_words - node.words + coalesce(last.digest.words, 0)"
    return aggregate_by_key(
        members,
        ["node"],
        conv_id="min(conv_id)",
        depth="node.depth",
        parent_conv_id=f"min_by({parent_id}, conv_id)",
        n_convs="count(*)",
        n_children=count_where("parts_at <= node.depth AND node.depth < length"),
        n_leaves=count_where("NOT ends_inside"),
        saved_tokens=f"sum(IF(node.depth <= parts_at, {saved_words}, 0))",
    )


def build_prefix_trie(
    turns: DataFrame,
    forks: DataFrame | None = None,
    lanes: int = 3,
    prime: int = PRIME,
    block_turns: int = 4096,
) -> PrefixTrie:
    """Build a conversation prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row of ``forks`` replaces the first ``head`` turns of ``conv_id`` with up to ``head`` leading stored turns of
    ``base_id``. Forks without a positive head are ignored. If a conversation has several, the one with the largest
    ``head`` is used, with ties broken by the largest ``base_id``. A fork does not need stored turns of its own.

    Turns are ordered by turn number (nulls first), then role and text. Duplicate rows count as separate turns. A null
    role or text is treated as empty, and texts are never truncated. Rows with a null ``conv_id`` and extra columns are
    ignored, and empty input produces no root node. On a fingerprint collision, the build is retried with new hash
    bases and one more lane.
    """
    turns = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    ).filter("conv_id IS NOT NULL")
    turns = turns.withColumn(
        "words", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    )
    if forks is None:
        forks = turns.sparkSession.range(0).selectExpr(
            "id AS conv_id", "id AS base_id", "id AS head"
        )
    forks = forks.selectExpr(
        *(f"bigint({name}) AS {name}" for name in ("conv_id", "base_id", "head"))
    )
    forks = materialize(
        select_top_per_key(
            forks.filter("conv_id IS NOT NULL AND head > 0"), ["conv_id"], ["head"]
        ),
        "forks",
    )
    for prints in (Fingerprints(n_lanes, prime) for n_lanes in count(lanes)):
        steps = _steps(turns, forks, prints, block_turns)
        if not _has_collision(shared_steps := _shared_steps(steps), turns, prints):
            return PrefixTrie(
                _aggregate_nodes(steps, shared_steps),
                steps.filter("node.depth = length").select("conv_id", "node"),
            )
        log.warning("Different prefixes had one fingerprint of %d lanes.", prints.lanes)


def compute_terminal_digests(trie: PrefixTrie) -> DataFrame:
    """Compute the SHA-256 ``digest`` of each terminal ``node``'s conversation ids, sorted and comma-separated.

    Ids are concatenated in parallel by range bucket and streamed into the hash, so the full list is never in memory.
    """
    id_bucket = F.shiftright("conv_id", _ID_BUCKET_BITS).alias("stretch")
    ids_expr = (
        "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',')"
    )
    buckets = aggregate_by_key(trie.ends, ["node", id_bucket], ids=ids_expr)
    buckets = buckets.repartition("node").sortWithinPartitions("node", "stretch")

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_rows in groupby(rows, lambda row: row[0]):
            digest = hashlib.sha256()
            for index, (_, text) in enumerate(node_rows):
                digest.update((f",{text}" if index else text).encode())
            yield node, digest.hexdigest()

    def iter_digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = iter_digests(batches)
        while chunk := list(islice(rows, _DIGESTS_PER_BATCH)):
            yield list(zip(*chunk))

    return map_batches(
        buckets,
        iter_digest_batches,
        f"node {dict(buckets.dtypes)['node']}, digest string",
    )
