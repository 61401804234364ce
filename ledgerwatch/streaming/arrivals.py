"""Exactly-once ingestion of each batch in the landing folder, as soon as its last file arrives."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.ingest.files import FileLoader
from ledgerwatch.operators.aggregates import collect_distinct_dates
from ledgerwatch.operators.joins import anti_join
from ledgerwatch.operators.merges import upsert_by_key
from ledgerwatch.periods import DateSet
from ledgerwatch.sources.landing import BATCH_KEYS, get_batch_files, filter_stable_files
from ledgerwatch.streaming.triggers import AVAILABLE_NOW_TRIGGER, start_foreach_batch


@dataclass(frozen=True)
class LandingStream:
    """Loads complete batches and buffers the files of incomplete ones, still compressed, in a state table.

    The load log tracks which batches have been processed.
    """

    loader: FileLoader
    poll_time: datetime = datetime.max

    def start(
        self, files_df: DataFrame, trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        stable_df = filter_stable_files(
            files_df, self.poll_time, self.loader.deliveries
        )
        return start_foreach_batch(
            stable_df, self.on_trigger, self.loader.warehouse, "landing", trigger
        )

    def on_trigger(self, stable_df: DataFrame, trigger_id: int) -> None:
        """Load the batches that are ready and buffer the remaining files.

        Files leave the buffer only after their batch is logged, so a retried micro-batch neither loses nor reloads any.
        Each file is stored once, under its trigger ID. A date's files are cleared once it has no incomplete batches.
        """
        loader = self.loader
        days = DateSet(collect_distinct_dates(stable_df, "batch_date"))
        pending_table = loader.warehouse.table(
            "state/landing/waiting", ["batch_date", "trigger_id"]
        )
        new_files_df = stable_df.withColumn("trigger_id", F.lit(str(trigger_id)))
        files_df = (
            upsert_by_key(pending_table.read(days), new_files_df, ["path"])
            if pending_table.exists()
            else new_files_df
        )
        batches_df = loader.batches_of(
            anti_join(files_df, loader.handled(days), BATCH_KEYS)
            if loader.log.exists()
            else files_df
        )
        loader.load_batches(batches_df, files_df)

        incomplete_df = batches_df.filter("NOT is_ready")
        pending_table.write_partitions(get_batch_files(incomplete_df, new_files_df))
        if complete_days := DateSet(
            set(pending_table.dates(days)).difference(
                collect_distinct_dates(incomplete_df, "batch_date")
            )
        ):
            pending_table.write_batch(new_files_df.limit(0), complete_days)

    def outcomes(self) -> DataFrame:
        """Return the processed batches, loaded or failed, with their line counts."""
        return self.loader.handled()
