"""Detect licence notices in documents with a positional index of rare words, using only built-in Spark functions.

Each template word is weighted by its inverse document frequency (IDF) in the corpus. The rarest words of a
template's rarest key phrase are its *anchors*, and the index stores each anchor's template and offset. When
all anchors of a template occur in a document at their relative positions, the surrounding words are searched
for the key phrases. A notice containing the key phrases is always found, regardless of which anchors are selected.

Only the templates, which are passed as arguments, and statistics about their words are broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import to_documents
from ledgerwatch.llm.notices import TEMPLATES, Template
from ledgerwatch.llm.words import alphanumeric_words
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.storage import materialize, stored_result

_ANCHORS_PER_TEMPLATE = 2


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Return one row per ``template`` with its ``label``, ``terms`` and ``keys`` (key phrase terms and offsets)."""
    templates_json = F.lit(json.dumps([template._asdict() for template in templates]))
    template_array = F.from_json(
        templates_json,
        "array<struct<label: string, text: string, key_phrases: array<string>>>",
    )
    exploded = spark.range(1, numPartitions=1).select(
        F.posexplode(template_array).alias("template", "given")
    )
    tokenized = exploded.select(
        "template",
        "given.label",
        alphanumeric_words("given.text").alias("terms"),
        F.transform(
            "given.key_phrases", lambda phrase: alphanumeric_words(phrase)
        ).alias("keys"),
    )
    offset_sql = "get(filter(sequence(0, size(terms)), at -> slice(terms, at + 1, size(key)) = key AND size(key) > 0), 0)"
    template_table = tokenized.withColumn(
        "keys",
        F.expr(f"transform(keys, key -> struct(key AS terms, {offset_sql} AS offset))"),
    )
    template_table = materialize(template_table, "templates")
    if invalid_row := template_table.filter(
        "size(keys) = 0 OR exists(keys, key -> key.offset IS NULL)"
    ).first():
        raise ValueError(
            f"A template of {invalid_row.label} needs key phrases that occur in its text."
        )
    return template_table


def _compute_idf(
    tokenized_docs: DataFrame, templates: DataFrame, n_documents: int
) -> DataFrame:
    """Compute the smoothed inverse document frequency (``idf``) of each ``word`` in the templates."""
    vocabulary = templates.selectExpr("explode(terms) AS word").distinct()
    occurrences = tokenized_docs.selectExpr(
        "explode(array_distinct(words)) AS word"
    ).join(F.broadcast(vocabulary), "word")
    doc_frequencies = vocabulary.join(
        occurrences.groupBy("word").count(), "word", "left"
    )
    idf_sql = f"1 + ln({n_documents + 1} / (1 + coalesce(count, 0)))"
    return materialize(
        doc_frequencies.selectExpr("word", f"{idf_sql} AS idf"), "weights"
    )


def _build_anchor_postings(templates: DataFrame, idf_weights: DataFrame) -> DataFrame:
    """Return each anchor ``word`` with its ``template`` and ``offset``, and the template's anchor count and length."""
    key_phrases = templates.selectExpr(
        "template", "size(terms) AS length", "posexplode(keys) AS (number, key)"
    )
    phrase_words = key_phrases.selectExpr(
        "*", "posexplode(key.terms) AS (place, word)"
    ).join(F.broadcast(idf_weights), "word")
    phrase_window = Window.partitionBy("template", "number")
    ranked_words = phrase_words.withColumn(
        "rank", F.row_number().over(phrase_window.orderBy(F.desc("idf"), "place"))
    )
    candidates = ranked_words.filter(f"rank <= {_ANCHORS_PER_TEMPLATE}").withColumns(
        {
            "anchors": F.count("*").over(phrase_window),
            "rarity": F.min("idf").over(phrase_window),
        }
    )
    phrase_rank = F.dense_rank().over(
        Window.partitionBy("template").orderBy(F.desc("rarity"), "number")
    )
    anchors = candidates.withColumn("choice", phrase_rank).filter("choice = 1")
    return anchors.selectExpr(
        "word", "template", "key.offset + place AS offset", "rank", "anchors", "length"
    )


def _with_term_weights(templates: DataFrame, idf_weights: DataFrame) -> DataFrame:
    terms = templates.selectExpr(
        "template", "label", "keys", "posexplode(terms) AS (offset, word)"
    )
    postings_sql = "sort_array(collect_list(struct(offset, word, idf)))"
    return aggregate_by_key(
        terms.join(F.broadcast(idf_weights), "word"),
        ["template", "label", "keys"],
        postings=postings_sql,
    )


def _find_anchor_hits(
    tokenized_docs: DataFrame, postings: DataFrame, slack: int
) -> DataFrame:
    """Return one row per anchor hit with its implied template ``start`` and, for the rarest anchor, its ``context``.

    Every document also emits a row for its first word, which avoids a second pass to compute ``n_words``.
    """
    hits = (
        tokenized_docs.selectExpr(
            "doc_id", "words", "posexplode_outer(words) AS (position, word)"
        )
        .join(F.broadcast(postings), "word", "left")
        .filter("template IS NOT NULL OR coalesce(position, 0) = 0")
        .withColumn("start", F.expr("position - offset"))
    )
    context_start = f"greatest(start - {slack}, 0)"
    context_sql = f"if(rank = 1, slice(words, {context_start} + 1, start + length + {slack} - {context_start}), NULL)"
    return hits.selectExpr(
        "doc_id",
        "size(words) AS n_words",
        "template",
        "start",
        "anchors",
        f"{context_sql} AS context",
    )


def _verify_candidates(candidates: DataFrame, slack: int) -> DataFrame:
    """Keep candidates with every key phrase within ``slack`` words of its expected position, and add ``coverage``.

    Coverage is the IDF-weighted fraction of template words found within the same tolerance.
    """

    def slice_context(offset: str, length: str) -> str:
        position = f"least(start, {slack}) + {offset}"
        slice_start = f"greatest({position} - {slack}, 0)"
        return f"slice(context, {slice_start} + 1, greatest({position} + {length} + {slack} - {slice_start}, 0))"

    def join_and_pad(terms: str) -> str:
        return f"concat(' ', array_join({terms}, ' '), ' ')"

    has_key_phrases = f"forall(keys, key -> contains({join_and_pad(slice_context('key.offset', 'size(key.terms)'))}, {join_and_pad('key.terms')}))"
    matched_postings = f"filter(postings, posting -> array_contains({slice_context('posting.offset', '1')}, posting.word))"
    sum_idf = "aggregate({}.idf, 0D, (total, idf) -> total + idf)".format
    return candidates.filter(has_key_phrases).withColumn(
        "coverage", F.expr(f"{sum_idf(matched_postings)} / {sum_idf('postings')}")
    )


@stored_result
def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, slack: int = 3
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, licence ``matches``, distinct sorted ``labels`` and ``score``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A template matches when all
    its key phrases occur within ``slack`` words of their expected positions. Each match has the template's
    ``start`` (a zero-based word offset), the ``template`` index, its ``label``, and its ``coverage``: the
    IDF-weighted fraction of template words present. Overlapping matches are all returned. The score is the
    highest coverage, or 0 if nothing matches, as with null or empty text. Long texts are scanned in full. Rows
    with the same id are treated as one document.
    """
    docs = to_documents(docs)
    tokenized_docs = docs.select("doc_id", alphanumeric_words("text").alias("words"))
    template_table = _build_template_table(docs.sparkSession, templates)
    idf_weights = _compute_idf(tokenized_docs, template_table, docs.count())
    anchor_hits = materialize(
        _find_anchor_hits(
            tokenized_docs, _build_anchor_postings(template_table, idf_weights), slack
        ),
        "lookups",
    )

    candidates = aggregate_by_key(
        anchor_hits.filter("template IS NOT NULL"),
        ["doc_id", "template", "start"],
        aligned="count(*) = max(anchors)",
        context="max(context)",
    )
    matches = _verify_candidates(
        candidates.filter("aligned").join(
            F.broadcast(_with_term_weights(template_table, idf_weights)), "template"
        ),
        slack,
    )
    match_sql = "struct(bigint(greatest(start, 0)) AS start, template, label, coverage)"
    matches_by_doc = aggregate_by_key(
        matches, ["doc_id"], matches=f"sort_array(collect_list({match_sql}))"
    )
    return (
        aggregate_by_key(anchor_hits, ["doc_id"], n_words="bigint(max(n_words))")
        .join(matches_by_doc, "doc_id", "left")
        .withColumn("matches", F.expr("coalesce(matches, array())"))
        .withColumn("labels", F.expr("sort_array(array_distinct(matches.label))"))
        .withColumn("score", F.expr("coalesce(array_max(matches.coverage), 0D)"))
    )
