"""Exact deduplication: a cuckoo index finds duplicate digests, and only the texts with those digests are compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import to_documents, join_ids
from ledgerwatch.llm.cuckoo import DigestIndex
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.storage import materialize, stored_result


def text_digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and binary text ``digest`` for a ``DigestIndex``. Null text is hashed as empty."""
    return docs.select(
        "doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    )


def _group_by_exact_text(candidates: DataFrame) -> DataFrame:
    """Group candidates by digest and exact text. Identical texts are partially aggregated before the shuffle."""
    groups = aggregate_by_key(
        candidates, ["digest", "text"], keep_id="max(doc_id)", group_size="count(*)"
    )
    return join_lookup(candidates, groups, ["digest", "text"]).select(
        "doc_id", "keep_id", "group_size"
    )


@stored_result
def exact_copy_groups(docs: DataFrame) -> DataFrame:
    """Group byte-identical texts and mark the document with the largest id in each group as the one to keep.

    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and its SHA-256 ``digest``.
    Null and empty texts are equal, and long texts are compared in full. Rows that share an id are treated as one
    document and counted once.
    """
    docs = to_documents(docs)
    digests = materialize(text_digests(docs), "digests")
    index = DigestIndex.empty(docs.sparkSession, digests.count()).insert(digests)
    candidates = materialize(
        join_lookup(digests, index.live(min_copies=2), ["digest"], "left_semi"), "hits"
    )
    return digests.join(
        _group_by_exact_text(join_ids(docs, candidates, "inner")), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "digest",
    )
