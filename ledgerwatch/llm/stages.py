"""Corpus pipeline stages that wrap the operators as functions of ``(spark, docs, data_dir)``.

Filter stages return the retained rows unchanged, with all their columns. Rows without an id are dropped
and the rest are deduplicated by id. Null text is treated as empty, very long texts are evaluated and
kept without truncation, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.llm.contamination import find_contamination
from ledgerwatch.llm.copies import exact_copy_groups
from ledgerwatch.llm.corpus import fold, join_ids, deduplicate_by_id, read_table
from ledgerwatch.llm.near_copies import near_copy_groups
from ledgerwatch.llm.packing import pack_documents
from ledgerwatch.llm.tokens import default_tokenizer_file
from ledgerwatch.llm.toxicity import score_toxicity, train_toxicity_model
from ledgerwatch.storage import materialize


def _drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    retained_df = join_ids(
        deduplicate_by_id(docs),
        materialize(rejected_df.select("doc_id"), "rejected"),
        "left_anti",
    )
    return retained_df.to(docs.schema)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more. The model trains on their labels, with a third held out."""
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(fold(3) != 1)
    )
    return _drop_rejected(docs, score_toxicity(docs, model).filter("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return _drop_rejected(docs, exact_copy_groups(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return _drop_rejected(docs, near_copy_groups(docs).filter("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return _drop_rejected(
        docs,
        find_contamination(docs, read_table(spark, data_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments with their ids."""
    return pack_documents(docs, default_tokenizer_file())
