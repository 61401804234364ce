"""Monthly customer and account master feeds, where each batch is a full snapshot."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.aggregates import collect_distinct_dates, select_top_per_key
from ledgerwatch.operators.filters import filter_by_dates
from ledgerwatch.periods import DateRange


@dataclass(frozen=True)
class MasterFeed:
    """A master feed and its key columns. Duplicate keys within a batch resolve to the row with the highest ``seq_id``."""

    feed: DataFrame
    keys: tuple[str, ...]
    usable: str = "true"

    @cached_property
    def batch_dates(self) -> list[date]:
        return collect_distinct_dates(self.feed)

    def batch_at(self, day: date) -> date | None:
        """Return the latest batch date on or before ``day``, or None if there is none."""
        index = bisect_right(self.batch_dates, day)
        return self.batch_dates[index - 1] if index else None

    def corrected(self, load_dates: DateRange, *columns: str) -> DataFrame:
        """Deduplicate the batches in ``load_dates`` to one row per key and batch (``table_date``)."""
        df = (
            filter_by_dates(self.feed, load_dates)
            .filter(self.usable)
            .fillna("", ["id", "id_dup_no"])
        )
        keys = ["table_date", *self.keys]
        return select_top_per_key(
            df.select(*keys, "seq_id", *columns), keys, ["seq_id"]
        ).drop("seq_id")

    def at(self, days: Iterable[date], *columns: str) -> DataFrame:
        """Return one row per key and requested day (``table_date``), from the latest snapshot as of that day."""
        days_by_batch = defaultdict(list)
        for day in days:
            if batch := self.batch_at(day):
                days_by_batch[batch].append(f"DATE'{day}'")
        cases = " ".join(
            f"WHEN table_date = DATE'{batch}' THEN array({', '.join(literals)})"
            for batch, literals in days_by_batch.items()
        )
        as_of_dates = (
            F.expr(f"CASE {cases} END") if days_by_batch else F.array("table_date")
        )
        return self.corrected(DateRange.spanning(days_by_batch), *columns).withColumn(
            "table_date", F.explode(as_of_dates)
        )


def account_master_feed(account_master: DataFrame) -> MasterFeed:
    return MasterFeed(account_master, ("act_no",), usable="act_no <> ''")


def customer_master_feed(customer_master: DataFrame) -> MasterFeed:
    return MasterFeed(customer_master, ("id", "id_dup_no"))


def get_period_starts(days: DateRange, *masters: MasterFeed) -> list[date]:
    """Split ``days`` at every master batch date and return the start date of each resulting period."""
    return sorted(
        {
            days.first,
            *(
                batch
                for master in masters
                for batch in master.batch_dates
                if batch in days
            ),
        }
    )


def with_validity_period(df: DataFrame, period_starts: list[date]) -> DataFrame:
    """Rename ``table_date``, which must be in ``period_starts``, to ``valid_from`` and add the next start as ``valid_to``."""
    starts_sql = "array(" + ", ".join(f"DATE'{day}'" for day in period_starts) + ")"
    valid_to = F.expr(
        f"get({starts_sql}, int(array_position({starts_sql}, table_date)))"
    )
    return df.withColumn("valid_to", valid_to).withColumnRenamed(
        "table_date", "valid_from"
    )
