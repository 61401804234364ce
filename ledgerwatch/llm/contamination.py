"""Benchmark contamination detection: find training documents that contain passages from benchmark items."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.postings import build_index, search_phrases
from ledgerwatch.llm.words import alphanumeric_words
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.storage import materialize, stored_result


def build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each ``item_id`` with its distinct ``width``-word n-grams as ``terms``. A shorter item is one n-gram."""
    items = benchmark.select(
        "item_id", alphanumeric_words("text").alias("words")
    ).filter("size(words) > 0")
    starts = items.selectExpr(
        "*", f"explode(sequence(1, greatest(size(words) - {width} + 1, 1))) AS start"
    )
    return starts.selectExpr(
        "item_id", f"slice(words, start, {width}) AS terms"
    ).distinct()


def _count_covered_words(matches: DataFrame) -> DataFrame:
    spans = aggregate_by_key(matches, ["doc_id", "start"], end="max(end)")
    preceding_spans = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_spans)), F.lit(0)
    )
    return aggregate_by_key(
        spans.withColumn("fresh", newly_covered), ["doc_id"], n_hit="sum(fresh)"
    )


@stored_result
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    min_share: float = 0.05,
    slop: int = 0,
) -> DataFrame:
    """Look up every ``width``-word n-gram of the benchmark's ``text`` in a positional index of the documents.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), the sorted
    ``items`` with a matching n-gram, and ``contaminated`` (``n_hit`` is positive and at least ``min_share`` of
    ``n_words``). ``slop`` is the number of extra words allowed within a match. Null and empty texts have no words
    in either input. Duplicate items and document ids count once. An item with a null id contributes to ``n_hit``
    but is not listed in ``items``.
    """
    index = build_index(docs)
    ngrams = materialize(build_benchmark_ngrams(benchmark, width), "windows")
    phrases = (
        ngrams.select("terms")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    phrases = materialize(phrases, "phrases")
    matches = search_phrases(index, phrases, slop)

    phrase_items = join_lookup(ngrams, phrases, ["terms"]).drop("terms")
    matched_items = join_lookup(
        matches.select("doc_id", "phrase_id").distinct(), phrase_items, ["phrase_id"]
    )
    items_by_doc = aggregate_by_key(
        matched_items, ["doc_id"], items="sort_array(collect_set(item_id))"
    )
    numerator, denominator = (
        Fraction(min_share).limit_denominator(1_000_000).as_integer_ratio()
    )
    return (
        index.documents.join(_count_covered_words(matches), "doc_id", "left")
        .join(items_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0L) AS n_hit",
            "coalesce(items, array()) AS items",
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND {denominator} * n_hit >= {numerator} * n_words"),
        )
    )
