"""Predefined queries that run the corpus operators over full tables. Texts and ids are reported as digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.contamination import find_contamination
from ledgerwatch.llm.copies import exact_copy_groups
from ledgerwatch.llm.corpus import fold, read_table
from ledgerwatch.llm.html_text import render_pages
from ledgerwatch.llm.licenses import scan_licenses
from ledgerwatch.llm.markov import generate_labelled_strings, train_markov_models
from ledgerwatch.llm.maxent import score_texts, train_language_model
from ledgerwatch.llm.near_copies import near_copy_groups
from ledgerwatch.llm.notices import FAMILY_PHRASES
from ledgerwatch.llm.packing import pack_documents
from ledgerwatch.llm.quality import score_quality
from ledgerwatch.llm.repeats import remove_repeats
from ledgerwatch.llm.secret_scans import SECRET_FORMATS, RANDOM_KIND, scan_secrets
from ledgerwatch.llm.short_repeats import documents_with_repeated_words
from ledgerwatch.llm.tokens import default_tokenizer_file
from ledgerwatch.llm.toxicity import score_toxicity, train_toxicity_model
from ledgerwatch.operators.joins import with_membership_flag
from ledgerwatch.storage import materialize


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all repeated 400-byte substrings.

    ``repeated`` flags documents with any bytes removed, or with a repeated passage of over 50 words of any byte length.
    """
    docs = read_table(spark, data_dir, "documents")
    removal_stats = remove_repeats(docs, min_bytes=400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    removal_stats = materialize(removal_stats, "losses")
    docs_with_repeats = documents_with_repeated_words(
        docs, removal_stats.filter("n_removed > 0"), min_words=51
    )
    return with_membership_flag(
        removal_stats, docs_with_repeats, ["doc_id"], "repeated"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token training sequences and return the position of each chunk."""
    packed = pack_documents(
        read_table(spark, data_dir, "documents"),
        default_tokenizer_file(),
        capacity=2048,
    )
    return packed.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and rendered visible text of each web page."""
    return render_pages(read_table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 6/7 of the corpus and its unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(7) == 2
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 4/5 of the labels."""
    held_out = fold(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = score_quality(read_table(spark, data_dir, "documents"), labels, cutoff=0.3)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 2/3 of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(3) == 1
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model, cutoff=0.7).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    groups = exact_copy_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word-level 13-gram overlap with the benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences mentioned in each document. The ``base`` columns only cover licence family phrases."""
    scans = scan_licenses(read_table(spark, data_dir, "documents"))
    family_matches = F.expr(
        f"filter(matches, found -> found.template < {len(FAMILY_PHRASES)})"
    )
    return scans.withColumn("base", family_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose 5-word shingle sets have Jaccard similarity >= 0.8."""
    return near_copy_groups(
        read_table(spark, data_dir, "documents"), width=5, threshold=0.8
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document. ``base_sha256`` only covers findings in known formats."""
    docs = read_table(spark, data_dir, "documents")

    def build_spans_expr(findings: str) -> str:
        return f"array_join(transform({findings}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')"

    def build_count_expr(kind: str) -> str:
        return f"bigint(size(filter(findings, found -> found.kind = '{kind}'))) AS n_{kind}"

    known_format_findings = f"filter(findings, found -> found.kind <> '{RANDOM_KIND}')"
    return scan_secrets(
        docs, train_markov_models(generate_labelled_strings(docs))
    ).selectExpr(
        "doc_id",
        *(build_count_expr(form.kind) for form in SECRET_FORMATS),
        f"sha2({build_spans_expr(known_format_findings)}, 256) AS base_sha256",
        f"{build_spans_expr('findings')} AS spans",
        build_count_expr(RANDOM_KIND),
    )
