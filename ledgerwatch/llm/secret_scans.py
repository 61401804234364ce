"""Secret detection using regexes for known formats and Markov models for other long, random-looking tokens.

Texts are scanned once with built-in Spark functions. Only the matches are shuffled, once, by document.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import to_documents
from ledgerwatch.llm.markov import MarkovModels
from ledgerwatch.operators.aggregates import aggregate_by_key

RANDOM_KIND = "random"
"""The ``kind`` assigned to findings detected only by the Markov models."""


class SecretFormat(NamedTuple):
    """A regex whose leftmost, non-overlapping matches are reported if group ``value`` has length >= ``min_length``."""

    kind: str
    pattern: str
    value: int = 0
    min_length: int = 1


SECRET_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{16,}"),
    SecretFormat("hex", "[0-9a-f]{24,}"),
)


def _extract_matches(form: SecretFormat) -> Column:
    """Return a text's matches, each with the length of the preceding ``gap``, or null if there are none."""
    matches = F.regexp_extract_all("text", F.lit(form.pattern), 0)
    gaps = F.split("text", form.pattern)
    pairs = F.zip_with(
        matches,
        gaps,
        lambda match, gap: F.struct(match.alias("match"), F.length(gap).alias("gap")),
    )
    return F.when(
        F.col("text").rlike(form.pattern),
        F.filter(pairs, lambda pair: pair["match"].isNotNull()),
    )


def _score_matches(
    docs: DataFrame, formats: Sequence[SecretFormat], models: MarkovModels
) -> DataFrame:
    """Return each match with its offsets and ``log_ratio``. A document with no long token gets a null placeholder row."""
    matches = (
        docs.select(
            "doc_id",
            F.posexplode(F.array(*map(_extract_matches, formats))).alias(
                "format", "matches"
            ),
        )
        .select(
            "doc_id", "format", F.posexplode_outer("matches").alias("number", "found")
        )
        .filter(f"number IS NOT NULL OR format = {len(formats) - 1}")
        .select("doc_id", "format", "number", "found.*")
        .repartition("doc_id")
    )
    values = [
        (
            F.regexp_extract("match", form.pattern, form.value)
            if form.value
            else F.col("match")
        )
        for form in formats
    ]
    min_length = F.lit([form.min_length for form in formats])[F.col("format")]
    candidates = matches.withColumn(
        "value", F.elt(F.col("format") + 1, *values)
    ).withColumns(
        {"length": F.length("match"), "counts": F.length("value") >= min_length}
    )
    scored = models.log_ratios(
        candidates, "value", ["doc_id", "format", "number", "gap", "length", "counts"]
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("doc_id", "format").orderBy("number")
    )
    return scored.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("length")
    )


def scan_secrets(
    docs: DataFrame,
    models: MarkovModels,
    formats: Sequence[SecretFormat] = SECRET_FORMATS,
    min_token_length: int = 16,
    min_log_ratio: float = 8.0,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``findings`` (``kind``, ``start``, ``end`` and the value's ``log_ratio``).

    Offsets are zero-based code points with an exclusive end. Findings are sorted by start, then by format order.
    Every token of at least ``min_token_length`` Base64 characters is scored, and is reported as ``random`` if it
    reaches ``min_log_ratio`` nats and is not contained in a known-format finding. Secret values are not returned.

    Null or empty texts have no findings, and run time is linear in text length. Rows with the same id are treated
    as one document, extra columns are ignored, and empty input produces empty output.
    """
    formats = [
        *formats,
        SecretFormat(RANDOM_KIND, f"[A-Za-z0-9+/_-]{{{min_token_length},}}={{0,2}}"),
    ]
    is_token = F.col("format") == len(formats) - 1
    doc_window = Window.partitionBy("doc_id").orderBy("start", "format")
    covered_to = F.zeroifnull(
        F.max(F.when(~is_token & F.col("counts"), F.col("end"))).over(doc_window)
    )
    matches = _score_matches(to_documents(docs), formats, models).withColumn(
        "covered_to", covered_to
    )

    is_uncovered_random = (F.col("log_ratio") >= min_log_ratio) & (
        F.col("end") > F.col("covered_to")
    )
    kind = F.lit([form.kind for form in formats])[F.col("format")].alias("kind")
    sortable_finding = F.struct(
        "start", "format", F.struct(kind, "start", "end", "log_ratio").alias("finding")
    )
    findings = F.collect_list(
        F.when(F.col("counts") & (~is_token | is_uncovered_random), sortable_finding)
    )
    return aggregate_by_key(
        matches, ["doc_id"], findings=F.sort_array(findings)["finding"]
    )
