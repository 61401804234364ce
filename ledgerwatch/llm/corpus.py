"""Helpers for reading, normalising, joining and sampling documents.

Every operator starts from ``to_documents``, so edge cases are handled consistently: rows with a null id
are dropped, rows that share an id are deduplicated, null text becomes an empty string, and other columns
are ignored regardless of their names. An empty table produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.membership import BloomFilter
from ledgerwatch.session import tune_session
from ledgerwatch.storage import Location, materialize

BROADCAST_IDS = 1_000_000
_ROW_GROUP_MB = 128


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``. A single small file would run as one task, so repartition it by its first column."""
    location = Location(tune_session(spark), data_dir) / f"{name}.parquet"
    df = spark.read.parquet(location.path)
    if (
        len(df.inputFiles()) == 1
        and 1 < (size_mb := location.size() >> 20) < _ROW_GROUP_MB
    ):
        return df.repartition(
            min(size_mb, spark.sparkContext.defaultParallelism), df.columns[0]
        )
    return df


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row whose text sorts last.

    Ids are nearly always unique, so uniqueness is checked first on the id column alone to avoid shuffling text.
    """
    df = df.filter(F.col(id_column).isNotNull())
    if df.groupBy(F.col(id_column).alias("id")).count().filter("count > 1").isEmpty():
        return df
    row_struct = F.struct("*")
    ranked = df.select(
        F.col(id_column).alias("id"),
        row_struct.alias("row"),
        F.struct(text_column, F.to_json(row_struct)).alias("rank"),
    )
    return (
        ranked.groupBy("id").agg(F.max_by("row", "rank").alias("row")).select("row.*")
    )


def to_documents(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Convert rows to the document schema: a unique ``doc_id`` and a non-null ``text``."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return deduplicate_by_id(
        df.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    )


def bloom_filtered_join(docs: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join documents on ``doc_id`` to a materialized table of any size, using an inner, left, semi or anti join.

    Only documents that pass a Bloom filter built from the table's ids are shuffled.
    """
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    candidates, unmatched = (
        part.select("row.*")
        for part in BloomFilter(right.select("doc_id")).sift(packed)
    )
    joined = candidates.join(right.hint("merge"), "doc_id", how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized table of ids with a few fixed-width columns.

    Tables of up to ``BROADCAST_IDS`` rows are broadcast, so no text is shuffled. Larger tables use a
    Bloom-filtered join, which shuffles only the likely matches.
    """
    if ids.count() <= BROADCAST_IDS:
        return docs.join(F.broadcast(ids), "doc_id", how)
    return bloom_filtered_join(docs, ids, how)


def fold(num_folds: int) -> Column:
    """Return the document's fold: CRC-32 of its id as a string, modulo ``num_folds``, so other tools can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a materialized, hash-based sample of at most ``limit`` rows. Intended for narrow rows.

    Rows are downsampled first, so the task that applies the final limit receives only a few times ``limit`` rows.
    """
    row_hash = F.xxhash64(*df.columns)
    stride = max(df.count() // (2 * limit), 1)
    return materialize(
        df.filter(row_hash % stride == 0).orderBy(row_hash, *df.columns).limit(limit),
        "sample",
    )


def labelled_sample(
    labels: DataFrame, label_column: str, docs: DataFrame, limit: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` (0 or 1) for at most ``limit`` documents.

    Null labels, values other than 0 or 1, and documents with conflicting labels are excluded.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_column).cast("int").alias("label")
    )
    consistent_labels = (
        typed_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    return bounded_sample(
        consistent_labels.drop("highest").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        ),
        limit,
    )
