"""A feed's own cleaning, between encryption and storage, and some steps to do it with."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import codes
from ledgerwatch.functions.text import flag, is_in
from ledgerwatch.operators.sets import union_all
from ledgerwatch.sources.layouts import CleaningStep
from ledgerwatch.storage import materialize

log = logging.getLogger(__name__)

_BATCH_HASH = "xxhash64(table_date, site)"


def drop_without_account(rows: DataFrame, batch_date: Column) -> DataFrame:
    return rows.filter("act_no IS NOT NULL")


def date_undated_postings(rows: DataFrame, batch_date: Column) -> DataFrame:
    """Take a posting without a date to have happened on that of its batch."""
    return rows.withColumn("cpu_date", F.coalesce("cpu_date", batch_date))


def drop_closed_accounts(rows: DataFrame, batch_date: Column) -> DataFrame:
    return rows.filter(~flag(is_in("status_pba_code", codes.CLOSED)))


def clean_table(rows: DataFrame, steps: Sequence[CleaningStep]) -> DataFrame:
    return reduce(lambda cleaned, step: step(cleaned, F.col("table_date")), steps, rows)


def clean_batches(
    rows: DataFrame, steps: Sequence[CleaningStep]
) -> tuple[DataFrame | None, DataFrame | None]:
    """The cleaned rows, stored, and the rows of the batches on which a step failed. Either is None if there are none.

    All batches are cleaned in one job. If that fails on the data, they are halved until the faulty ones stand alone.
    """
    if not steps:
        return rows, None
    try:
        cleaned = clean_table(rows, steps)
    except Exception:
        log.exception("A cleaning step does not fit its feed.")
        return None, rows
    try:
        return materialize(cleaned, "cleaned"), None
    except (PySparkException, Py4JJavaError):
        lowest, highest = rows.selectExpr(
            f"min({_BATCH_HASH})", f"max({_BATCH_HASH})"
        ).first()
        if lowest == highest:
            log.exception("A cleaning step failed on a batch.")
            return None, rows
    is_low = F.expr(f"{_BATCH_HASH} <= {(lowest + highest) // 2}L")
    halves = zip(
        *(clean_batches(rows.filter(half), steps) for half in (is_low, ~is_low))
    )
    cleaned, failed = ([part for part in parts if part is not None] for parts in halves)
    return union_all(cleaned) if cleaned else None, (
        union_all(failed) if failed else None
    )
