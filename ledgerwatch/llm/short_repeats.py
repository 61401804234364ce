"""Post-deduplication check for repeated passages that are long in words but too short in bytes to have been removed.

Each word n-gram selects one of its shorter n-grams as its *anchor* (a minimizer), based on content alone, so adjacent
n-grams usually share an anchor. Only anchors are counted corpus-wide. Full n-grams are compared where an anchor recurs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwatch.llm.corpus import to_documents, bloom_filtered_join
from ledgerwatch.llm.tasks import Columns, map_texts
from ledgerwatch.llm.words import TokenizedTexts, mix_hashes, sliding_window_argmin
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.joins import with_membership_flag, semi_join
from ledgerwatch.operators.membership import MemberSet
from ledgerwatch.storage import materialize, stored_result


class _HashedRuns(NamedTuple):
    """The text index, 64-bit hash, anchor position and anchor hash of every word n-gram in a batch of texts."""

    owners: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ngram_size: int) -> _HashedRuns:
        words = TokenizedTexts.of(texts)
        subgrams, width = words.hashes, 1
        while 2 * width < ngram_size:
            subgrams = mix_hashes(mix_hashes(subgrams[:-width]) + subgrams[width:])
            width = 2 * width
        positions = sliding_window_argmin(subgrams, ngram_size - width + 1)
        starts = np.flatnonzero(
            words.owners[: len(positions)] == words.owners[ngram_size - 1 :]
        )
        hashes = mix_hashes(subgrams[starts]) + subgrams[starts + ngram_size - width]
        positions = positions[starts]
        return cls(words.owners[starts], hashes, positions, subgrams[positions])


@stored_result
def documents_with_repeated_words(
    docs: DataFrame, known: DataFrame, min_words: int
) -> DataFrame:
    """Return the ``doc_id`` of ``known`` documents and of any with ``min_words`` consecutive words that recur anywhere.

    Words are split on whitespace, with A-Z lowercased. Null, empty and short texts have no n-grams, very long texts
    are searched in full, and rows with the same id count as one document. Known documents, such as those already
    identified as duplicates, are not compared with one another.
    """

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        ngrams = _HashedRuns.of(batch["text"], min_words)
        first_indices = np.flatnonzero(np.diff(ngrams.places, prepend=-1))
        return batch["doc_id"].take(ngrams.owners[first_indices]), ngrams.anchors[
            first_indices
        ].view(np.int64)

    def extract_candidate_ngrams(batch: pa.RecordBatch) -> Columns:
        ngrams = _HashedRuns.of(batch["text"], min_words)
        is_candidate = np.isin(
            ngrams.anchors.view(np.int64), batch["anchors"].flatten().to_numpy()
        )
        return batch["doc_id"].take(ngrams.owners[is_candidate]), ngrams.hashes[
            is_candidate
        ].view(np.int64)

    docs = to_documents(docs)
    known = known.select("doc_id")
    anchors = materialize(
        map_texts(docs, extract_anchors, "doc_id long, anchor long"), "anchors"
    )
    flagged_anchors = with_membership_flag(anchors, known, ["doc_id"], "is_known")
    candidate_anchors = aggregate_by_key(
        flagged_anchors, ["anchor"], matters="count(*) > 1 AND NOT bool_and(is_known)"
    ).filter("matters")
    matched_anchors = MemberSet(candidate_anchors.select("anchor"), "undecided").keep(
        anchors
    )
    candidate_docs = materialize(
        aggregate_by_key(matched_anchors, ["doc_id"], anchors="collect_set(anchor)"),
        "suspects",
    )
    candidate_ngrams = materialize(
        map_texts(
            bloom_filtered_join(docs, candidate_docs, "inner"),
            extract_candidate_ngrams,
            "doc_id long, run long",
        ),
        "runs",
    )
    repeated_ngrams = candidate_ngrams.groupBy("run").count().filter("count > 1")
    return (
        semi_join(candidate_ngrams, repeated_ngrams, ["run"])
        .select("doc_id")
        .union(known)
        .distinct()
    )
