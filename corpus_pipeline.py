"""Pipeline that filters toxic text, deduplicates, decontaminates and packs raw documents into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.llm import stages
from ledgerwatch.llm.corpus import read_table
from ledgerwatch.storage import materialize, stored_result

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact_dedup", stages.drop_exact_copies),
    ("near_dedup", stages.drop_near_copies),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack),
]


@stored_result
def _sequences(docs: DataFrame, sf_dir: str) -> DataFrame:
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir), name)
    return final_stage(docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in shared scratch storage."""
    return _sequences(read_table(spark, sf_dir, "documents"), sf_dir)
