"""Derive each account's warning status from the daily warning feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch import codes
from ledgerwatch.functions.text import blank_if_null, flag
from ledgerwatch.functions.traits import ACCOUNT_ORDER, get_stored_trait_columns
from ledgerwatch.operators.aggregates import select_distinct, select_top_per_key
from ledgerwatch.operators.filters import drop_missing_keys, filter_by_dates
from ledgerwatch.operators.joins import enrich
from ledgerwatch.periods import ALL_DAYS, DateRange
from ledgerwatch.session import shuffle_buffers_rows
from ledgerwatch.storage import materialize

ACCOUNT_DAY_KEYS = ("table_date", "act_no")

_PRECEDENCE_COLUMNS = (
    "warn_date",
    "warn_release_date",
    "warn_mark",
    "status_pba_code",
    "status_ectrl_flg",
)
_FLAG_COLUMNS = ("marked", "derived")
_ROWS_PER_FILE = 125_000


def warning_status(warning_flags: DataFrame, days: DateRange = ALL_DAYS) -> DataFrame:
    """Return the latest warning for each day and valid account.

    Rows are repartitioned before deduplication. Accounts have few rows per day, so map-side aggregation would save
    little and would sort a whole Parquet row group, possibly tens of millions of rows, in one task. If the shuffle
    itself would buffer all those rows, they are first materialized to small files so that each task reads only a few.
    """
    valid_df = drop_missing_keys(filter_by_dates(warning_flags, days), "act_no").filter(
        "is_valid_act_flg = 'Y'"
    )
    valid_df = valid_df.select(
        *ACCOUNT_DAY_KEYS,
        *_PRECEDENCE_COLUMNS,
        *get_stored_trait_columns(warning_flags, ACCOUNT_ORDER),
    )
    if shuffle_buffers_rows(valid_df.sparkSession):
        valid_df = materialize(
            valid_df, "warnings", maxRecordsPerFile=str(_ROWS_PER_FILE)
        )
    return with_effective_warning(
        select_top_per_key(
            valid_df.repartition(*ACCOUNT_DAY_KEYS),
            ACCOUNT_DAY_KEYS,
            _PRECEDENCE_COLUMNS,
        )
    )


def with_effective_warning(warnings: DataFrame) -> DataFrame:
    """Derive the status columns. The feed keeps marks after a release, so only ``effective_mark`` reflects releases."""
    is_derived = flag("status_ectrl_flg = 'Y'")
    is_released = flag(
        "warn_release_date IS NOT NULL AND (warn_date IS NULL OR warn_date < warn_release_date)"
    )
    derived_label = F.concat(
        blank_if_null("status_pba_code"), F.lit(codes.DERIVED_SUFFIX)
    )
    return warnings.select(
        *ACCOUNT_DAY_KEYS,
        F.col("status_pba_code").alias("status"),
        "warn_mark",
        "warn_date",
        flag(f"warn_mark = '{codes.MARKED_FLAG}'").alias("marked"),
        is_derived.alias("derived"),
        F.when(~is_released, F.col("warn_mark")).alias("effective_mark"),
        F.when(is_derived, derived_label)
        .otherwise(F.col("status_pba_code"))
        .alias("status_label"),
        *get_stored_trait_columns(warnings, ACCOUNT_ORDER),
    )


def with_status(df: DataFrame, status: DataFrame, *columns: str) -> DataFrame:
    """Join the given ``warning_status`` columns on account and run date. Flags default to false if there is no warning."""
    enriched = enrich(df, status, ACCOUNT_DAY_KEYS, *columns)
    flag_columns = [column for column in columns if column in _FLAG_COLUMNS]
    return enriched.fillna(False, flag_columns) if flag_columns else enriched


def newly_warned(warning_flags: DataFrame, days: DateRange) -> DataFrame:
    """Return the accounts in each run date's batch whose ``warn_date`` is the previous day."""
    new_warnings = drop_missing_keys(
        filter_by_dates(warning_flags, days), "act_no"
    ).filter("warn_date = table_date - 1")
    return select_distinct(new_warnings, *ACCOUNT_DAY_KEYS)


def extract_warning_events(warning_flags: DataFrame) -> DataFrame:
    """Return the distinct ``act_no`` and ``warn_date`` pairs of marked valid accounts, including those since released."""
    marked_df = warning_flags.filter(
        f"warn_mark = '{codes.MARKED_FLAG}' AND is_valid_act_flg = 'Y' AND warn_date IS NOT NULL"
    )
    return select_distinct(
        drop_missing_keys(marked_df, "act_no"), "act_no", "warn_date"
    )
