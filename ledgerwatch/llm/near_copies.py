"""Near-duplicate clustering by an exact Jaccard similarity join of shingle sets in tries.

1. Deduplicate identical sets. Prune sets with too many unique shingles (held by no other set) to match anything.
2. Sort each remaining set by one global shingle order, rarest first. Two similar sets then share a shingle
   that lies in the *prefix* of one and in the shorter *head* of the other (prefix filtering; Xiao et al., 2008).
3. Assign each set to a *cell* of bounded size with sets that share its prefix shingles. A task loads a
   cell into a trie and self-joins it.
4. Where the sets with a given prefix shingle still span several components, those outside the largest probe the
   other cells that contain it. This preserves connectivity without comparing all pairs in a huge cluster.

Shingles are compared by hashes of at least 56 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerwatch.llm.corpus import to_documents, join_ids
from ledgerwatch.llm.set_trie import OrderedSet, SetTrie
from ledgerwatch.llm.tasks import (
    Columns,
    lengths_to_offsets,
    to_list_array,
    map_batches,
    map_texts,
)
from ledgerwatch.llm.words import TokenizedTexts
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.graphs import connected_components
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.storage import materialize, stored_result

# Fixed cost, in shingles, added to each set when sizing cells. This also bounds the number of sets in a cell.
_SET_OVERHEAD = 1000
_CELL_KEYS = ["leader", "part"]


def shingle_sets(docs: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Return each set's ``size``, ``digest`` and sorted ``shingles`` within the lowest ``share`` of the hash range."""
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = TokenizedTexts.of(batch["text"]).shingle_sets(width)
        samples = [hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets]
        shingles = to_list_array(
            np.concatenate(samples),
            lengths_to_offsets([len(sample) for sample in samples]),
        )
        return (
            batch["doc_id"],
            [len(hashes) for hashes in sets],
            [xxh3_128_digest(hashes) for hashes in sets],
            shingles,
        )

    return map_texts(
        docs,
        shingle_batch,
        "doc_id long, size long, digest binary, shingles array<long>",
    )


def _max_missing_shingles(min_overlap: Fraction) -> str:
    """Return SQL for how many of a set's shingles a match may lack while covering the fraction ``min_overlap``."""
    return f"(size * {min_overlap.denominator - min_overlap.numerator} DIV {min_overlap.denominator})"


@stored_result
def _sifted(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each document's ``size``, canonical ``set_id`` and whether its set is a match candidate (``hopeful``).

    ``set_id`` is the smallest id among documents with the same non-empty set. Shingles are counted in just enough
    of the hash range for a typical text to have more unique shingles there than a match may lack in total.
    Pruning is therefore exact, not an estimate; the remaining sets are counted in full later.
    """
    sets = materialize(
        shingle_sets(docs, width, share=1.5 * float(1 - threshold)), "sets"
    )
    canonical_ids = aggregate_by_key(sets, ["digest"], set_id="min(doc_id)")
    members = materialize(
        join_lookup(sets, canonical_ids, ["digest"]).select("doc_id", "size", "set_id"),
        "members",
    )
    distinct_sets = join_ids(
        sets, members.filter("doc_id <> set_id").select("doc_id"), "left_anti"
    )
    postings = distinct_sets.selectExpr("doc_id", "explode(shingles) AS shingle")
    shingle_counts = aggregate_by_key(
        postings, ["shingle"], set_id="min(doc_id)", holders="count(*)"
    )
    unique_counts = materialize(
        aggregate_by_key(
            shingle_counts.filter("holders = 1"), ["set_id"], own="count(*)"
        ),
        "own",
    )
    return join_lookup(members, unique_counts, ["set_id"], "left").selectExpr(
        "doc_id",
        "size",
        "if(size = 0, doc_id, set_id) AS set_id",
        f"size > 0 AND coalesce(own, 0) <= {_max_missing_shingles(threshold)} AS hopeful",
    )


@stored_result
def _ordered_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each set's unique shingle count (``own``) and its ``shared`` shingles, encoded to sort rarest first."""
    sets = materialize(shingle_sets(docs, width), "sets")
    postings = sets.selectExpr(
        "doc_id AS set_id", "size", "explode(shingles) AS shingle"
    )
    shingle_counts = aggregate_by_key(postings, ["shingle"], holders="count(*)").filter(
        "holders > 1"
    )
    element_expr = "shiftleft(least(bigint(3 * log2(holders)), 127), 56) | shiftrightunsigned(shingle, 8)"
    ordered = aggregate_by_key(
        join_lookup(postings, shingle_counts, ["shingle"]),
        ["set_id", "size"],
        shared=f"sort_array(collect_list({element_expr}))",
    )
    return ordered.withColumn("own", F.expr("size - size(shared)")).filter(
        f"own <= {_max_missing_shingles(threshold)}"
    )


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the prefix elements that can produce a candidate pair, each with the most ``central`` set containing it.

    That set has the fewest unique shingles, with ties going to the one whose rarest shared shingle is most
    frequent. In a cluster of near duplicates, this is typically the original.
    """
    prefix_expr = f"slice(shared, 1, int({_max_missing_shingles(threshold)} + 1 - own))"
    entries = sets.selectExpr(
        "set_id",
        "size",
        "own",
        "-shiftright(shared[0], 56) AS rarity",
        f"posexplode({prefix_expr}) AS (place, element)",
    ).withColumn(
        "in_head",
        F.expr(
            f"own + place <= {_max_missing_shingles(2 * threshold / (1 + threshold))}"
        ),
    )
    elements = aggregate_by_key(
        entries,
        ["element"],
        useful="count(*) > 1 AND bool_or(in_head)",
        central="min(struct(own, rarity, set_id))",
    )
    candidate_elements = elements.filter("useful").drop("useful")
    return join_lookup(
        entries.select("element", "set_id", "in_head"), candidate_elements, ["element"]
    )


def _assign_home_cells(
    sets: DataFrame, prefixes: DataFrame, cell_size: int
) -> DataFrame:
    """Assign each set to a cell, grouping by its most central candidate (``leader``) and salting into ``parts``."""
    leaders = aggregate_by_key(prefixes, ["set_id"], leader="min(central).set_id")
    weighted_sets = sets.selectExpr(
        "set_id", f"size - own + {_SET_OVERHEAD} AS weight"
    ).join(leaders, "set_id")
    part_counts = aggregate_by_key(
        weighted_sets, ["leader"], parts=f"ceil(sum(weight) / {cell_size})"
    )
    assignments = join_lookup(weighted_sets, part_counts, ["leader"])
    return assignments.selectExpr(
        "set_id", "leader", "pmod(xxhash64(set_id), parts) AS part", "parts"
    )


def _trie_similarity_join(
    cell_members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges between labels. In each cell, sets marked ``stored`` build a trie that ``probes`` sets search.

    Stored sets are sorted first and the rest are streamed, so a task never holds more than one cell in memory.
    """

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            elements = batch["shared"].values.to_numpy()
            offsets = batch["shared"].offsets.to_pylist()
            columns = (
                batch[name].to_pylist()
                for name in (*_CELL_KEYS, "stored", "probes", "label", "size")
            )
            for (start, end), *cell_key, is_stored, is_probe, label, size in zip(
                pairwise(offsets), *columns
            ):
                yield cell_key, is_stored, is_probe, OrderedSet(
                    label, size, elements[start:end].copy()
                )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        nodes, neighbours = [], []
        for _, cell_rows in groupby(iter_rows(batches), itemgetter(0)):
            trie = SetTrie(threshold)
            for _, is_stored, is_probe, ordered_set in cell_rows:
                if is_probe:
                    trie.link(ordered_set)
                if is_stored:
                    trie.insert(ordered_set)
            for column, values in zip((nodes, neighbours), trie.groups.stars()):
                column += values
            if len(nodes) > 100_000:
                yield nodes, neighbours
                nodes, neighbours = [], []
        yield nodes, neighbours

    partitioned = join_lookup(cell_members, sets, ["set_id"]).repartition(*_CELL_KEYS)
    ordered = partitioned.sortWithinPartitions(
        *_CELL_KEYS, F.desc("stored"), F.expr("set_id <> leader"), "own", "set_id"
    )
    return map_batches(ordered, join_partition, "node long, neighbour long")


def _get_cell_members(assignments: DataFrame) -> DataFrame:
    """Return every set in its assigned cell, and replicate each leader to all cells it leads to connect them."""
    leaders = assignments.selectExpr("leader AS set_id", *_CELL_KEYS)
    cell_members = assignments.select("set_id", *_CELL_KEYS).union(leaders).distinct()
    return cell_members.selectExpr(
        "*", "set_id AS label", "true AS stored", "true AS probes"
    )


def _get_cross_cell_probes(prefixes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the other cells in which each set may have a match outside its current component (``label``)."""
    postings = prefixes.select("element", "set_id", "in_head").join(
        assignments, "set_id"
    )
    label_counts = aggregate_by_key(postings, ["element", "label"], holders="count(*)")
    element_stats = aggregate_by_key(
        label_counts,
        ["element"],
        groups="count(*)",
        largest="max(struct(holders, label)).label",
    )
    postings = materialize(
        join_lookup(postings, element_stats.filter("groups > 1"), ["element"]),
        "holders",
    )
    cells = aggregate_by_key(
        postings,
        ["element", *_CELL_KEYS],
        any_head="bool_or(in_head)",
        low="min(label)",
        high="max(label)",
    )
    probe_candidates = postings.filter("label <> largest").withColumnsRenamed(
        {"leader": "own_leader", "part": "own_part"}
    )
    return (
        join_lookup(probe_candidates, cells, ["element"])
        .filter("(leader <> own_leader OR part <> own_part) AND (in_head OR any_head)")
        .filter("label <> low OR label <> high")
        .select("set_id", "label", *_CELL_KEYS)
        .distinct()
    )


def _merge_labels(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).withColumnRenamed("node", "label")
    merged = join_lookup(assignments, components, ["label"], "left")
    return materialize(
        merged.selectExpr("set_id", "coalesce(component, label) AS label", *_CELL_KEYS),
        "labels",
    )


@stored_result
def near_copy_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, cell_size: int = 1_000_000
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's set holds its distinct shingles of ``width`` words, split on whitespace with A-Z lower-cased; a
    shorter text is one shingle. Two documents are connected when their Jaccard similarity is greater than or equal
    to ``threshold``. Null, empty and blank texts match nothing, very long texts are not truncated, and rows are
    deduplicated by id.

    ``cell_size`` is roughly the number of shingles that a task holds in memory. It does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    docs = to_documents(docs)
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    members = _sifted(docs, width, ratio)
    candidate_ids = members.filter("hopeful AND doc_id = set_id").select("doc_id")
    sets = _ordered_sets(join_ids(docs, candidate_ids, "left_semi"), width, ratio)
    prefixes = materialize(_build_prefix_index(sets, ratio), "prefixes")
    assignments = materialize(
        _assign_home_cells(sets, prefixes, cell_size), "homes"
    ).withColumn("label", F.col("set_id"))
    assignments = _merge_labels(
        assignments, _trie_similarity_join(_get_cell_members(assignments), sets, ratio)
    )

    probes = materialize(_get_cross_cell_probes(prefixes, assignments), "visits")
    if not probes.isEmpty():
        build_side = assignments.join(
            probes.select(*_CELL_KEYS).distinct(), _CELL_KEYS, "left_semi"
        )
        cell_members = build_side.withColumn("stored", F.lit(True)).unionByName(
            probes.withColumn("stored", F.lit(False))
        )
        assignments = _merge_labels(
            assignments,
            _trie_similarity_join(
                cell_members.withColumn("probes", ~F.col("stored")), sets, ratio
            ),
        )

    components = join_lookup(
        assignments,
        aggregate_by_key(assignments, ["label"], smallest="min(set_id)"),
        ["label"],
    )
    return join_lookup(
        members, components.select("set_id", "smallest"), ["set_id"], "left"
    ).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(smallest, set_id) AS component_id"
    )
