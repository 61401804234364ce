"""File ingestion: unzip, validate, encrypt, and write each batch partitioned by date and site."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch import credentials
from ledgerwatch.functions.crypto import Cipher, mark_encrypted
from ledgerwatch.functions.text import is_in
from ledgerwatch.ingest.cleaning import clean_batches
from ledgerwatch.ingest.reconciliation import WriteCounters
from ledgerwatch.operators.aggregates import (
    count_where,
    select_distinct,
    aggregate_by_key,
)
from ledgerwatch.operators.filters import filter_by_dates
from ledgerwatch.operators.joins import anti_join, with_membership_flag, semi_join
from ledgerwatch.operators.sets import union_all, union_with_source
from ledgerwatch.periods import ALL_DAYS, DateRange, DateSet, Days
from ledgerwatch.session import run_concurrently
from ledgerwatch.sinks.tables import Table
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.sources.archives import END_OF_FILE, ArchiveAccess, read_lines
from ledgerwatch.sources.landing import (
    BATCH_KEYS,
    value_by_feed,
    deduplicate_files,
    discover_batches,
    get_batch_files,
    filter_stable_files,
)
from ledgerwatch.sources.layouts import DELIVERIES, DeliverySpec, Layout
from ledgerwatch.sources.records import (
    cut_fields,
    build_field_text_exprs,
    reject_reason,
    build_typed_columns,
)
from ledgerwatch.sources.schemas import EVENT_DATE_COLUMNS, MONEY_TYPE
from ledgerwatch.storage import materialize

log = logging.getLogger(__name__)

LINES_PER_TASK = 250_000
"""Lines are repartitioned in blocks of this size, so that one site's very large file is parsed by many tasks."""

DATES_PER_POLL = 3

_BATCH_KEYS = ("table_date", "site")


def poll_drop_folder(
    files: DataFrame,
    warehouse: Warehouse,
    poll_time: datetime,
    deliveries: Sequence[DeliverySpec] = DELIVERIES,
) -> DataFrame:
    """Return every batch in the drop folder, and record the ready ones as dispatched.

    ``is_new`` is true at exactly one poll time for each batch: the first at which it is ready.
    """
    batches = discover_batches(
        deduplicate_files(filter_stable_files(files, poll_time, deliveries)), deliveries
    ).drop("paths")
    batches = materialize(batches, "batches")
    dispatch_log = warehouse.table("handed_on", ["batch_date"])
    poll_ts = F.expr(f"TIMESTAMP_NTZ'{poll_time}'")
    dispatch_log.insert_absent(
        batches.filter("is_ready").select(*BATCH_KEYS, poll_ts.alias("handed_on_at")),
        ALL_DAYS,
        BATCH_KEYS,
    )
    is_new = F.col("handed_on_at").eqNullSafe(poll_ts)
    return (
        batches.join(dispatch_log.read(), list(BATCH_KEYS), "left")
        .withColumn("is_new", is_new)
        .drop("handed_on_at")
    )


@dataclass(frozen=True)
class FileLoader:
    """Loads delivered feed files. Identifiers are encrypted before any write, including to scratch storage."""

    warehouse: Warehouse
    cipher: Cipher | None
    deliveries: Sequence[DeliverySpec] = DELIVERIES
    password_of: Callable[[str], str] = credentials.archive_password

    def table(self, delivery: DeliverySpec) -> Table:
        return self.warehouse.by_site(f"loaded/{delivery.feed}")

    def archive(self, delivery: DeliverySpec) -> Table:
        return self.warehouse.by_site(f"archive/{delivery.feed}")

    @property
    def rejects(self) -> Table:
        """Rejected lines by batch. ``record`` holds the raw line, encrypted unless the loader has no cipher."""
        return self.warehouse.by_site("rejects/files", ("batch_date", "feed"))

    @property
    def log(self) -> Table:
        """The load log: the latest ``outcome`` of each batch, and the number of the ``poll`` that produced it.

        A ``held_back`` batch lists its ``missing_pieces``. A ``failed`` batch has a ``failure`` of password, archive
        or cleaning. For a ``loaded`` batch, ``rows_read`` is the sum of ``rows_rejected``, ``rows_dropped`` (by
        cleaning) and ``rows_loaded``; ``amount_total`` and ``last_dated`` are control totals over the loaded rows.
        """
        return self.warehouse.table("load_log", ["batch_date"])

    def read(self, delivery: DeliverySpec, days: DateRange = ALL_DAYS) -> DataFrame:
        """Read and decrypt a feed's loaded rows. Blank sites are restored, as partition paths store them as null."""
        df = self.table(delivery).read(days).fillna("", ["site"])
        return self.cipher.decrypt_columns(df) if delivery.layout.secrets else df

    def read_rejects(self, days: DateRange = ALL_DAYS) -> DataFrame:
        return self.rejects.read(days).fillna("", ["site"])

    def check_archive(
        self, delivery: DeliverySpec, days: DateRange = ALL_DAYS
    ) -> DataFrame:
        """Count each batch's stored rows, and the rows that differ between the table and its archive copy."""
        stored_df = self.table(delivery).read(days)
        combined_df = union_with_source(
            {"table": stored_df, "archive": self.archive(delivery).read(days)}, "copy"
        )
        row_counts = aggregate_by_key(
            combined_df,
            stored_df.columns,
            stored=count_where("copy = 'table'"),
            copies=F.count("*"),
        )
        return aggregate_by_key(
            row_counts,
            _BATCH_KEYS,
            row_count="sum(stored)",
            differing_count=count_where("copies <> 2 * stored"),
        )

    def load(
        self, files: DataFrame, poll_time: datetime, days: DateRange = ALL_DAYS
    ) -> None:
        """Load the complete batches in ``days``, overwriting previous loads of them, and log the incomplete ones."""
        stable_files = filter_by_dates(
            filter_stable_files(files, poll_time, self.deliveries), days, "batch_date"
        )
        self.load_batches(self.batches_of(stable_files), stable_files)

    def load_new(
        self,
        files: DataFrame,
        poll_time: datetime,
        max_dates: int | None = DATES_PER_POLL,
    ) -> None:
        """Incrementally load the ready batches for each feed's oldest ``max_dates`` new dates.

        The rest are deferred to the next poll; ``None`` disables the limit. Failed batches are retried on every
        poll and do not count against the limit.
        """
        stable_files = filter_stable_files(files, poll_time, self.deliveries)
        processed_batches = (
            self.handled()
            if self.log.exists()
            else stable_files.selectExpr(*BATCH_KEYS, "'' AS outcome").limit(0)
        )
        batches = self.batches_of(
            anti_join(
                stable_files, processed_batches.filter("outcome = 'loaded'"), BATCH_KEYS
            )
        )
        if max_dates is not None:
            new_batches = anti_join(batches, processed_batches, BATCH_KEYS)
            date_rank = F.row_number().over(
                Window.partitionBy("feed").orderBy("batch_date")
            )
            ranked_dates = select_distinct(
                new_batches.filter("is_ready"), "feed", "batch_date"
            ).withColumn("turn", date_rank)
            deferred_batches = semi_join(
                new_batches,
                ranked_dates.filter(f"turn > {max_dates}"),
                ["feed", "batch_date"],
            )
            batches = anti_join(batches, deferred_batches, BATCH_KEYS)
        self.load_batches(batches, stable_files)

    def validate(self, files: DataFrame, poll_time: datetime) -> None:
        """Validate the complete batches and write their rejects, without loading anything."""
        stable_files = filter_stable_files(files, poll_time, self.deliveries)
        ready_batches = self.batches_of(stable_files).filter("is_ready")
        archive_access = {
            delivery.feed: self._access(delivery)
            for delivery in self.deliveries
            if delivery.zipped
        }
        invalid_lines = self._checked_lines(
            get_batch_files(ready_batches, stable_files), archive_access
        ).filter("reason IS NOT NULL")
        invalid_lines = materialize(self._protected(invalid_lines), "faults")
        batches_with_rejects = (
            semi_join(ready_batches, self.read_rejects(), BATCH_KEYS)
            if self.rejects.exists()
            else ready_batches.limit(0)
        )
        self.rejects.write_partitions(
            self._rejected(invalid_lines),
            anti_join(batches_with_rejects, invalid_lines, BATCH_KEYS),
        )

    def handled(self, days: Days = ALL_DAYS) -> DataFrame:
        """Return the loaded and failed batches, with their loaded and rejected row counts."""
        processed_batches = self.log.read(days).filter("outcome <> 'held_back'")
        return processed_batches.select(
            *BATCH_KEYS, "outcome", "rows_loaded", "rows_rejected"
        )

    def batches_of(self, stable_files: DataFrame) -> DataFrame:
        return materialize(
            discover_batches(deduplicate_files(stable_files), self.deliveries),
            "batches",
        )

    def load_batches(self, batches: DataFrame, stable_files: DataFrame) -> None:
        """Load the ``batches`` that are ready. The log is written last, and only if the row counts reconcile.

        Only a successful load overwrites data: a failed batch keeps its existing rows and archive copy,
        and does not block other batches.
        """
        ready_batches = batches.filter("is_ready")
        archive_access = self._known_passwords()
        is_password_missing = is_in(
            "feed",
            [
                spec.feed
                for spec in self.deliveries
                if spec.zipped and spec.feed not in archive_access
            ],
        )
        lines = self._checked_lines(
            get_batch_files(ready_batches.filter(~is_password_missing), stable_files),
            archive_access,
        )
        lines = materialize(self._protected(lines), "lines")
        # Materialize separately so Spark knows this side is small. Otherwise every use of the valid lines shuffles them.
        unreadable_batches = materialize(
            lines.filter("reason = 'archive'").select(*BATCH_KEYS), "unreadable"
        )
        valid_lines = anti_join(
            lines.filter("fields IS NOT NULL"), unreadable_batches, BATCH_KEYS
        )

        cleaned_dfs = {}
        metric_dfs = [
            _get_line_metrics(lines),
            ready_batches.filter(is_password_missing).selectExpr(
                *BATCH_KEYS, "'password' AS failure"
            ),
        ]
        cleaning_tasks = [
            partial(clean_batches, self._typed(spec, valid_lines), spec.cleaning)
            for spec in self.deliveries
        ]
        for delivery, (cleaned_df, failed_df) in zip(
            self.deliveries, run_concurrently(self.warehouse.spark, cleaning_tasks)
        ):
            batch_key_exprs = (
                "site",
                f"'{delivery.feed}' AS feed",
                "table_date AS batch_date",
            )
            if cleaned_df is not None:
                cleaned_dfs[delivery] = mark_encrypted(
                    cleaned_df,
                    delivery.layout.secrets,
                    self.cipher and self.cipher.label,
                )
                metric_dfs.append(
                    cleaned_df.selectExpr(
                        *batch_key_exprs, "1 AS loaded", *_get_control_fields(delivery)
                    )
                )
            if failed_df is not None:
                metric_dfs.append(
                    failed_df.selectExpr(*batch_key_exprs, "'cleaning' AS failure")
                )
        incomplete_batches = batches.filter("NOT is_ready").select(
            *BATCH_KEYS, "missing_pieces"
        )
        self._store(
            cleaned_dfs,
            lines,
            materialize(
                _aggregate_batch_metrics(union_all([*metric_dfs, incomplete_batches])),
                "outcomes",
            ),
        )

    def _store(
        self,
        cleaned_dfs: Mapping[DeliverySpec, DataFrame],
        lines: DataFrame,
        outcomes: DataFrame,
    ) -> None:
        """Write the cleaned rows, archive copies and rejects, reconcile the row counts, then log the outcomes."""
        agg_exprs = {
            name: f"sum(rows_{name})" for name in ("read", "dropped", "loaded")
        }
        totals = aggregate_by_key(
            outcomes, ["feed", "batch_date", "outcome"], **agg_exprs
        ).collect()
        days = DateSet(total.batch_date for total in totals)
        loaded_totals = [total for total in totals if total.outcome == "loaded"]
        previous_outcomes = (
            self.handled(days) if self.log.exists() else outcomes.limit(0)
        )

        def get_stale_batches(count_col: str) -> DataFrame:
            """Return the rare reloaded batches whose ``count_col`` is now zero but may have been positive before."""
            possibly_nonempty = previous_outcomes.filter(
                f"{count_col} > 0 OR outcome = 'failed'"
            )
            return semi_join(
                outcomes.filter(f"{count_col} = 0 AND outcome = 'loaded'"),
                possibly_nonempty,
                BATCH_KEYS,
            )

        def count_rejects(df: DataFrame) -> DataFrame:
            return counters.counting(df, "rejected", ~F.col("has_failed")).drop(
                "has_failed"
            )

        counters = WriteCounters()
        flagged_lines = with_membership_flag(
            lines, outcomes.filter("outcome = 'failed'"), BATCH_KEYS, "has_failed"
        )
        rejects = self._rejected(flagged_lines.select(*lines.columns, "has_failed"))
        write_tasks = [
            partial(
                self.rejects.write_partitions,
                rejects,
                get_stale_batches("rows_rejected"),
                count_rejects,
            )
        ]
        for delivery, df in cleaned_dfs.items():
            loaded_dates = DateSet(
                total.batch_date
                for total in loaded_totals
                if total.feed == delivery.feed
            )
            if loaded_dates or not self.table(delivery).exists():
                self.table(delivery).exported.reopen(loaded_dates)
                stale_partitions = get_stale_batches("rows_loaded").filter(
                    F.col("feed") == delivery.feed
                )
                stale_partitions = stale_partitions.selectExpr(
                    "batch_date AS table_date", "site"
                )
                tables = {"loaded": self.table(delivery)}
                if delivery.zipped:
                    tables["archived"] = self.archive(delivery)
                for name, table in tables.items():
                    write_tasks.append(
                        partial(
                            table.write_partitions,
                            df,
                            stale_partitions,
                            partial(counters.counting, name=name),
                        )
                    )
        run_concurrently(self.warehouse.spark, write_tasks)

        zipped_feeds = {delivery.feed for delivery in cleaned_dfs if delivery.zipped}
        counters.require(
            sum(total.read - total.dropped for total in loaded_totals),
            "loaded",
            "rejected",
        )
        counters.require(
            sum(total.loaded for total in loaded_totals if total.feed in zipped_feeds),
            "archived",
        )
        is_held_back = F.col("outcome") == "held_back"
        log_updates = outcomes.filter(~is_held_back).union(
            anti_join(outcomes.filter(is_held_back), previous_outcomes, BATCH_KEYS)
        )
        self.log.upsert(
            log_updates.withColumn("poll", F.lit(self._next_poll())), days, BATCH_KEYS
        )

    def _next_poll(self) -> int:
        counter_file = self.log.location / "_polls"
        poll_number = int(counter_file.read_text()) + 1 if counter_file.exists() else 1
        counter_file.replace_text(str(poll_number))
        return poll_number

    def _access(self, delivery: DeliverySpec) -> ArchiveAccess:
        return ArchiveAccess(self.password_of(delivery.feed), delivery.member)

    def _known_passwords(self) -> dict[str, ArchiveAccess]:
        archive_access = {}
        for delivery in (spec for spec in self.deliveries if spec.zipped):
            try:
                archive_access[delivery.feed] = self._access(delivery)
            except credentials.MissingSecretError as exc:
                log.warning("Any batches of %s will fail. %s", delivery.feed, exc)
        return archive_access

    def _checked_lines(
        self, files: DataFrame, archive_access: Mapping[str, ArchiveAccess]
    ) -> DataFrame:
        """Parse the files' lines into ``fields``, and set a reject ``reason`` on those that cannot be loaded."""
        line_error = F.when(
            F.col("line_no") != END_OF_FILE, self._by_layout(reject_reason)
        )
        return (
            read_lines(
                files.select("path", *BATCH_KEYS, "content").repartition("path"),
                archive_access,
            )
            .repartition(*BATCH_KEYS, F.expr(f"line_no DIV {LINES_PER_TASK}"))
            # Using a generator parses the fields only once and prevents filter pushdown below the shuffle.
            .withColumn("fields", F.explode(F.array(self._by_layout(cut_fields))))
            .withColumn(
                "reason", F.when(F.col("unreadable"), "archive").otherwise(line_error)
            )
        )

    def _protected(self, lines: DataFrame) -> DataFrame:
        """Encrypt identifiers before writing. Valid lines keep their ``fields``, invalid lines their ``record``.

        All layouts share the same few temporary columns for encrypting their identifiers.
        """
        secret_cols = [
            f"secret_{i}"
            for i in range(
                max(len(delivery.layout.secrets) for delivery in self.deliveries)
            )
        ]

        def build_secrets_array(layout: Layout) -> Column:
            return F.array(
                *(
                    F.expr(expr)
                    for field, expr in build_field_text_exprs(layout).items()
                    if field.kind == "secret"
                )
            )

        def build_fields_array(layout: Layout) -> Column:
            secret_col_by_field = dict(zip(layout.secrets, secret_cols))
            return F.expr(
                f"array({', '.join(secret_col_by_field.get(f.name, expr) for f, expr in build_field_text_exprs(layout).items())})"
            )

        record = (
            self.cipher.encrypt(F.col("line"))
            if self.cipher
            else F.expr("make_valid_utf8(string(line))")
        )
        if secret_cols:
            plaintext_df = lines.withColumn(
                "secrets", self._by_layout(build_secrets_array)
            )
            plaintext_df = plaintext_df.selectExpr(
                "*",
                *(
                    f"get(secrets, {i}) AS {col_name}"
                    for i, col_name in enumerate(secret_cols)
                ),
            )
            lines = self.cipher.encrypt_columns(plaintext_df, secret_cols)
        return lines.select(
            "path",
            "line_no",
            *BATCH_KEYS,
            "reason",
            F.when(F.col("reason").isNotNull(), record).alias("record"),
            F.when(
                F.expr("reason IS NULL AND fields IS NOT NULL"),
                self._by_layout(build_fields_array),
            ).alias("fields"),
        )

    def _by_layout(self, build_column: Callable[[Layout], Column]) -> Column:
        return value_by_feed(
            self.deliveries, lambda delivery: build_column(delivery.layout)
        )

    def _typed(self, delivery: DeliverySpec, valid_lines: DataFrame) -> DataFrame:
        columns = [
            "path",
            "line_no",
            "site",
            F.col("batch_date").alias("table_date"),
            *build_typed_columns(delivery.layout),
        ]
        return valid_lines.filter(F.col("feed") == delivery.feed).select(*columns)

    def _rejected(self, lines: DataFrame) -> DataFrame:
        """Build the reject rows. An unreadable archive yields one reject, even if some lines were read from it."""
        unreadable_archives = lines.filter("reason = 'archive'")
        invalid_lines = anti_join(
            lines.filter("reason <> 'archive'"), unreadable_archives, ["path"]
        )
        rejects = (
            invalid_lines.unionByName(unreadable_archives)
            .drop("fields")
            .hint("rebalance", *BATCH_KEYS)
        )
        return mark_encrypted(rejects, ["record"], self.cipher and self.cipher.label)


def _get_line_metrics(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        *BATCH_KEYS,
        "IF(reason = 'archive', reason, NULL) AS failure",
        f"int(line_no <> {END_OF_FILE}) AS read",
        "int(reason IS NOT NULL) AS rejected",
        "int(fields IS NOT NULL) AS good",
        "int(NULL) AS loaded",
        f"CAST(NULL AS {MONEY_TYPE}) AS amount",
        "date(NULL) AS dated",
    )


def _get_control_fields(delivery: DeliverySpec) -> tuple[str, str]:
    """Return SQL for the control fields a sender can reconcile against: the first money field and the event date."""
    amount_col = next(
        (field.name for field in delivery.layout.fields if field.kind == "money"),
        "NULL",
    )
    date_col = (
        event_col
        if (event_col := EVENT_DATE_COLUMNS.get(delivery.target))
        in delivery.layout.names
        else "NULL"
    )
    return f"CAST({amount_col} AS {MONEY_TYPE}) AS amount", f"date({date_col}) AS dated"


def _aggregate_batch_metrics(metrics: DataFrame) -> DataFrame:
    """Aggregate line metrics, loaded rows and failures into one outcome row per batch."""

    def zero_if_failed(agg_expr: str) -> str:
        return f"IF(max(failure) IS NULL, coalesce({agg_expr}, 0), 0)"

    return aggregate_by_key(
        metrics,
        BATCH_KEYS,
        outcome="IF(count(missing_pieces) > 0, 'held_back', IF(count(failure) > 0, 'failed', 'loaded'))",
        missing_pieces="max(missing_pieces)",
        failure="max(failure)",
        rows_read=zero_if_failed("sum(read)"),
        rows_rejected=zero_if_failed("sum(rejected)"),
        rows_dropped=zero_if_failed("sum(good) - count(loaded)"),
        rows_loaded=zero_if_failed("count(loaded)"),
        amount_total="coalesce(sum(amount), 0)",
        last_dated="max(dated)",
    )
