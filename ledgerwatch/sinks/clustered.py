"""A ledger bucketed by account on write, so that downstream readers avoid a shuffle."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.text import quoted
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.filters import filter_by_dates
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.sequences import ID_BLOCK_SIZE
from ledgerwatch.periods import ALL_DAYS, DateSet, Days
from ledgerwatch.sinks.tables import Transform, Table
from ledgerwatch.storage import Location, materialize

HOT_ACCOUNTS_PER_BUCKET = 4
"""An account is hot in a batch if this many accounts of its size would exceed the average bucket size."""


class BucketedLedger(Table):
    """Postings partitioned by date and bucketed by ``act_no`` into ``buckets`` files, sorted by account and time.

    Spark reads the bucket spec from an external table in the session catalog, which is recreated if missing. Grouping
    or windowing by account then needs no exchange, and an account lookup opens one file per day.

    One task reads a whole bucket, so hot accounts are isolated to avoid skew: their postings for that batch go to the
    ``crowded=true`` partition, which is written and read in parallel. Aim for a few hundred MB per bucket per day.
    """

    def __init__(self, location: Location, buckets: int):
        super().__init__(location, ("table_date", "crowded"))
        self.buckets = buckets

    def parts(self, days: Days = ALL_DAYS) -> list[DataFrame]:
        """Return the bucketed postings, followed by hot account postings if any. No account-day appears in both."""
        self._require_own_layout()
        table_name = self._in_catalog()
        partitions = self._partitions(days)
        bucketed_days = DateSet(day for day, is_hot in partitions if is_hot == "false")
        if bucketed_days:
            clauses = " ".join(
                f"PARTITION (table_date = '{day}', crowded = false)"
                for day in sorted(bucketed_days)
            )
            self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {clauses}")
        self.spark.catalog.refreshTable(table_name)
        columns = [
            F.col(field.name).alias(field.name, metadata=field.metadata)
            for field in self.schema()
        ]
        bucketed_df = (
            filter_by_dates(self.spark.table(table_name), bucketed_days)
            .filter("NOT crowded")
            .select(*columns)
        )
        hot_paths = [
            folder.path
            for (_, is_hot), folder in partitions.items()
            if is_hot == "true"
        ]
        return [bucketed_df, *([self._read_folders(hot_paths)] if hot_paths else [])]

    def _in_catalog(self) -> str:
        """Register the external table if needed and return its DDL-derived name. Dropping it deletes no files."""
        ddl = f"""
            ({self.schema().toDDL()}, crowded boolean) USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
            PARTITIONED BY (table_date, crowded)
            CLUSTERED BY (act_no) SORTED BY (act_no, ts, seq_id) INTO {self.buckets} BUCKETS
            LOCATION {quoted(self.location.qualified)}"""
        table_name = f"ledgerwatch_{sha256(ddl.encode()).hexdigest()[:16]}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {ddl}")
        return table_name

    def _crowded_accounts(self, df: DataFrame) -> DataFrame:
        """Return the hot accounts for each date.

        A batch has fewer than ``HOT_ACCOUNTS_PER_BUCKET`` of them per bucket, so the result is safe to broadcast.
        """
        counts = aggregate_by_key(df, ["table_date", "act_no"], postings="count(*)")
        with_totals = join_lookup(
            counts,
            aggregate_by_key(counts, ["table_date"], total="sum(postings)"),
            ["table_date"],
        )
        hot_accounts = with_totals.filter(
            f"postings * {HOT_ACCOUNTS_PER_BUCKET * self.buckets} > total"
        )
        return materialize(
            hot_accounts.selectExpr(
                "table_date AS crowded_on", "act_no AS crowded_act"
            ),
            "crowded",
        )

    def _arranged(
        self, df: DataFrame, days: Days, transform: Transform | None, by_date: bool
    ) -> DataFrame:
        """Filter to ``days``, rebalancing only for an expensive ``transform``, since bucketing repartitions anyway."""
        return (
            super()._arranged(df, days, transform, by_date)
            if transform
            else filter_by_dates(df, days)
        )

    def _overwrite(self, df: DataFrame) -> None:
        """Repartition and overwrite. Shuffling and bucketing use the same hash, so each task writes one file per date."""
        join_condition = F.expr("table_date = crowded_on AND act_no <=> crowded_act")
        flagged_df = df.join(
            F.broadcast(self._crowded_accounts(df)), join_condition, "left"
        )
        flagged_df = flagged_df.withColumn("crowded", F.col("crowded_on").isNotNull())
        repartitioned_df = flagged_df.repartition(
            self.buckets,
            F.expr(f"IF(crowded, string(seq_id DIV {ID_BLOCK_SIZE}), act_no)"),
        )
        table_name = self._in_catalog()
        repartitioned_df.select(*self.spark.table(table_name).columns).write.insertInto(
            table_name, overwrite=True
        )
