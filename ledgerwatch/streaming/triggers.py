"""Helpers for starting checkpointed streaming queries and replaying historical data through them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerwatch.operators.sets import union_all
from ledgerwatch.session import run_concurrently
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.sources.feeds import Feeds, trim_string_columns
from ledgerwatch.sources.schemas import SCHEMAS
from ledgerwatch.storage import Location, create_scratch_folder, scratch_scope

AVAILABLE_NOW_TRIGGER: Mapping[str, object] = {"availableNow": True}
"""The default trigger: process all available data, then stop. Pass ``{"processingTime": ...}`` to keep running."""

FILES_PER_TRIGGER = 1000


def read_feed_stream(
    input_dir: Location,
    feed: str,
    max_files: int | None = FILES_PER_TRIGGER,
    schema: str | None = None,
) -> DataFrame:
    """Read a feed as a stream from the Parquet files under ``<input_dir>/<feed>``.

    Each micro-batch reads the oldest ``max_files`` files, so a backlog is processed over several micro-batches
    of the same run. Feeds that are not declared in ``SCHEMAS`` require a ``schema``.
    """
    reader = input_dir.spark.readStream.schema(schema or SCHEMAS[feed]).option(
        "recursiveFileLookup", True
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return trim_string_columns(reader.parquet((input_dir / feed).path))


@dataclass(frozen=True)
class HeartbeatSource:
    """A heartbeat stream that advances the watermark while a source is idle, as Spark only advances it on new rows."""

    folder: Location

    def tick(self, now: datetime) -> None:
        """Emit a heartbeat signaling that all rows from before ``now`` have arrived."""
        (temp_file := self.folder / "_draft").write_text(now.isoformat())
        temp_file.publish_as(self.folder / uuid.uuid4().hex)

    def ticks(self) -> DataFrame:
        (self.folder / "_clock").write_text("")
        return self.folder.spark.readStream.text(self.folder.path).selectExpr(
            "CAST(value AS TIMESTAMP_NTZ) AS now"
        )


def create_checkpointed_writer(
    stream_df: DataFrame, warehouse: Warehouse, name: str, trigger: Mapping[str, object]
) -> DataStreamWriter:
    """Create a stream writer whose checkpoint is stored in the warehouse, alongside its output tables."""
    return stream_df.writeStream.option(
        "checkpointLocation", (warehouse.checkpoints / name).path
    ).trigger(**trigger)


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    trigger: Mapping[str, object],
    *,
    cache: bool = True,
) -> StreamingQuery:
    """Start a checkpointed query that passes each micro-batch, cached by default for reuse, to ``batch_handler``."""

    def process_batch(batch_df: DataFrame, trigger_id: int) -> None:
        try:
            with scratch_scope(warehouse.spark):
                batch_handler(batch_df.persist() if cache else batch_df, trigger_id)
        finally:
            batch_df.unpersist()

    return (
        create_checkpointed_writer(stream_df, warehouse, name, trigger)
        .foreachBatch(process_batch)
        .start()
    )


def replay(
    feeds: Feeds,
    feed_names: list[str],
    order_expr: str,
    start_query: Callable[..., StreamingQuery],
    deliveries: int = 3,
    on_last_delivery: Callable[[], None] = lambda: None,
) -> None:
    """Replay stored tables, unchanged, through a streaming job in several deliveries of roughly equal size.

    ``order_expr`` is a numeric SQL expression that defines arrival order; ties go in the same delivery. For each
    delivery, ``start_query`` receives one stream per table and runs from its checkpoint until it has caught up.
    Files within a delivery are unordered, so they are read as a single micro-batch. ``on_last_delivery`` is called
    after the last delivery is published, before the job processes it.
    """
    spark = feeds.spark
    tables = {name: feeds.as_stored(name) for name in feed_names}
    order_df = union_all(
        df.selectExpr(f"{order_expr} AS arrival") for df in tables.values()
    )
    quantiles = [step / deliveries for step in range(1, deliveries + 1)]
    *boundaries, _ = order_df.agg(
        F.percentile_approx("arrival", quantiles, 100)
    ).first()[0] or [None]
    delivery_col = F.expr(
        " + ".join(
            ["0", *(f"IF({order_expr} > {boundary}, 1, 0)" for boundary in boundaries)]
        )
    )

    folder = create_scratch_folder(spark, "replay")
    staging_dir = folder / "waiting"
    input_dir = folder / "inbox"

    def stage_feed(name: str) -> None:
        df = tables[name]
        parallelism = spark.sparkContext.defaultParallelism
        # Write an empty file first so that even an empty table triggers a micro-batch.
        df.limit(0).write.parquet((input_dir / name).path)
        repartitioned_df = (
            df.repartition(parallelism)
            if df.rdd.getNumPartitions() < parallelism
            else df
        )
        repartitioned_df.withColumn("delivery", delivery_col).write.partitionBy(
            "delivery"
        ).parquet((staging_dir / name).path)

    run_concurrently(spark, [partial(stage_feed, name) for name in feed_names])
    for step in range(len(boundaries) + 1):
        for name in feed_names:
            if (partition_dir := staging_dir / name / f"delivery={step}").exists():
                partition_dir.publish_as(input_dir / name / f"delivery-{step}")
        if step == len(boundaries):
            on_last_delivery()
        start_query(
            *(
                read_feed_stream(input_dir, name, None, tables[name].schema.toDDL())
                for name in feed_names
            )
        ).awaitTermination()
