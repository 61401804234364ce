"""Export definitions: which models are exported, with their file names and sort order."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.crypto import Cipher
from ledgerwatch.operators.aggregates import select_distinct
from ledgerwatch.periods import DateRange, DateSet, Days, add_days
from ledgerwatch.plans import catalog
from ledgerwatch.plans.desk import Desk
from ledgerwatch.plans.model import Model
from ledgerwatch.session import run_concurrently
from ledgerwatch.sinks.exports import export_csv, export_csv_folder, export_fixed_text
from ledgerwatch.sinks.tables import Table
from ledgerwatch.storage import Location


@dataclass(frozen=True)
class CsvExport:
    """Exports a model as one CSV file per run date, sorted by the ``descending`` columns and then by account."""

    model: Model
    descending: tuple[str, ...] = ()

    def file_name(self, day: date, next_day: bool = False) -> str:
        return f"{self.model.name}_EXPORT_{add_days(day, int(next_day)):%Y%m%d}.csv"

    def write(self, desk: Desk, days: Days) -> None:
        file_name_fn = partial(
            self.file_name, next_day=self.model.name in desk.settings.next_day_exports
        )
        sort_columns = [*map(F.desc, self.descending), "act_no"]
        export_csv(
            desk.read(self.model, days),
            desk.warehouse.exports / self.model.name,
            days,
            file_name_fn,
            sort_columns,
        )


@dataclass(frozen=True)
class TextExport:
    """Exports a model as fixed-width text for a downstream system. ``line`` is the SQL expression for each record."""

    layout: str
    model: Model
    line: str
    order: str

    def file_name(self, day: date) -> str:
        return f"{self.layout}_{day:%Y%m%d}.txt"

    def write(self, desk: Desk, days: Days) -> None:
        df = desk.read(self.model, days)
        output_dir = desk.warehouse.exports / self.layout
        export_fixed_text(
            df, F.expr(self.line), output_dir, days, self.file_name, [self.order]
        )


CSV_EXPORTS = (
    CsvExport(catalog.pass_through),
    CsvExport(catalog.pass_through_early),
    CsvExport(catalog.midnight_cashout),
    CsvExport(catalog.midnight_cashout_early),
    CsvExport(catalog.micro_reversals, descending=("counterparty_count",)),
    CsvExport(catalog.virtual_account_burst),
    CsvExport(catalog.virtual_account_drain),
)

TEXT_EXPORTS = (
    TextExport(
        "control",
        catalog.quick_withdrawal,
        "replace(table_date, '-') || space(96) || act_no",
        "act_no",
    ),
    TextExport(
        "referral",
        catalog.partner_bank_referrals,
        "bnk_id || space(4) || payee",
        "payee",
    ),
    TextExport("phone", catalog.senior_max_withdrawals, "phone || space(10)", "act_no"),
)


def export_changes(desk: Desk, models: Collection[Model], days: Days) -> None:
    """Export the models' dates that were written since their last export, with account numbers in plaintext.

    A keyless pipeline exports nothing and leaves those dates pending for a pipeline that has the key.
    """

    def write_pending(export: CsvExport | TextExport) -> None:
        table = desk.table(export.model)
        if pending_dates := table.exported.unfinished(days):
            export.write(desk, pending_dates)
            table.exported.finish(pending_dates & table.progress.finished())

    exports = [
        export
        for export in (*CSV_EXPORTS, *TEXT_EXPORTS)
        if export.model in models and not desk.is_keyless
    ]
    run_concurrently(desk.spark, [partial(write_pending, export) for export in exports])


class EventPartitionIndex:
    """Maps a table's partitions to their event months. Call it with a date range to read only the matching partitions."""

    def __init__(self, table: Table, event_column: str):
        months_df = select_distinct(
            table.read(),
            table.date_column,
            F.trunc(event_column, "month").alias("event_month"),
        )
        self._table = table
        self._entries = months_df.dropna().collect()
        self.months = sorted({month for _, month in self._entries})

    def __call__(self, days: DateRange) -> DataFrame:
        return self._table.read(
            DateSet(
                partition
                for partition, month in self._entries
                if DateRange.month(month) & days
            )
        )


def _next_day_literal(day: date) -> str:
    """Format the day after ``day``. Feeds use 9999-12-31 for "never"; Spark supports later dates, but Python does not."""
    return "10000-01-01" if day == date.max else str(add_days(day, 1))


def export_query(
    query: str,
    tables: Mapping[str, DataFrame | Callable[[DateRange], DataFrame]],
    dates: Iterable[date],
    period: Literal["daily", "monthly"],
    columns_to_decrypt: Sequence[str],
    cipher: Cipher,
    output_dir: Location,
) -> None:
    """Run a user's SQL query for the day or month of each date, writing CSV files to ``period=<first day>`` directories.

    The query references its tables in braces and its bounds as ``:start`` (inclusive) and ``:end`` (exclusive).
    A table may be a callable that reads only the data a period needs, such as an ``EventPartitionIndex``.
    """
    to_period = {"daily": DateRange.day, "monthly": DateRange.month}[period]

    def export_period(days: DateRange) -> None:
        bounds = {
            "start": F.expr(f"DATE'{days.first}'"),
            "end": F.expr(f"DATE'{_next_day_literal(days.last)}'"),
        }
        inputs = {
            name: table if isinstance(table, DataFrame) else table(days)
            for name, table in tables.items()
        }
        result_df = output_dir.spark.sql(query, bounds, **inputs)
        export_csv_folder(
            cipher.decrypt_columns(result_df, columns_to_decrypt),
            output_dir / f"period={days.first}",
        )

    run_concurrently(
        output_dir.spark,
        [partial(export_period, days) for days in dict.fromkeys(map(to_period, dates))],
    )
