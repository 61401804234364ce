"""Detect accounts that exhaust the daily ATM limit and withdraw again as soon as it resets at midnight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.clock import second_of_day
from ledgerwatch.operators.aggregates import count_where, aggregate_by_key, sum_where
from ledgerwatch.operators.filters import Band, filter_by_bands
from ledgerwatch.operators.joins import anti_join
from ledgerwatch.operators.membership import MemberSet
from ledgerwatch.periods import DateRange
from ledgerwatch.prepare.flows import filter_by_event_date
from ledgerwatch.prepare.netting import POSTING_DEDUP_KEYS
from ledgerwatch.prepare.warnings import ACCOUNT_DAY_KEYS
from ledgerwatch.rules.suppression import (
    EVENING_REMARK,
    MORNING_REMARK,
    suppress_sent_alerts,
    with_remark,
)
from ledgerwatch.storage import ZSTD_OPTIONS, materialize

NIGHT_SECONDS = 3600
MIDNIGHT_BAND = {
    "day_atm_total": (85000, 100050),
    "day_in_total": (10000, 205625),
    "night_atm_count": (1, 7),
    "night_atm_total": (100, 100035),
    "night_balance": (0, 79773),
}

_USED_COLUMNS = [
    *POSTING_DEDUP_KEYS,
    *"table_date loaded seq_id amount balance is_inflow is_atm is_night is_evening".split(),
]

# Pack a night posting's time, feed and ID into one number, so Spark finds the latest by hash aggregation without a sort.
_NIGHT_SORT_KEY = f"(2 * CAST(ts - CAST(cpu_date AS TIMESTAMP_NTZ) AS INT) + int(is_evening)) * {1 << 64}BD + seq_id"


def _assign_run_dates(
    net: DataFrame, days: DateRange, lag: int, *, evening: bool = False
) -> DataFrame:
    """Assign postings to run dates. Each run date covers the day ``lag`` days earlier and the night that follows it."""
    in_night_window = second_of_day("ts") <= NIGHT_SECONDS
    night_flags = F.array(
        F.when(F.expr("is_inflow OR is_atm"), False), F.when(in_night_window, True)
    )
    return (
        filter_by_event_date(
            net.withColumn("loaded", F.col("table_date")),
            days.shift(1 - lag).reach_back(1),
        )
        .withColumn("is_night", F.explode(night_flags))
        .withColumns(
            {
                "table_date": F.expr(f"cpu_date + {lag} - int(is_night)"),
                "is_evening": F.lit(evening),
            }
        )
        .filter(days.holds("table_date"))
        .select(*_USED_COLUMNS)
    )


def _find_midnight_cashouts(postings: DataFrame, lag: int, band: Band) -> DataFrame:
    metrics = aggregate_by_key(
        postings,
        [*ACCOUNT_DAY_KEYS, (F.col("table_date") - lag).alias("first_day")],
        day_atm_total=sum_where("NOT is_night AND is_atm"),
        day_in_total=sum_where("NOT is_night AND is_inflow"),
        night_atm_count=count_where("is_night AND is_atm"),
        night_atm_total=sum_where("is_night AND is_atm"),
        night_balance=f"greatest(max_by(balance, IF(is_night, {_NIGHT_SORT_KEY}, NULL)), 0)",
    )
    return filter_by_bands(metrics, [band])


def midnight_cashout(
    net: DataFrame, sent: DataFrame, days: DateRange, band: Band = MIDNIGHT_BAND
) -> DataFrame:
    """Detect midnight cash-outs in the full feed, where the night window falls on the day before the run date."""
    alerts = _find_midnight_cashouts(_assign_run_dates(net, days, lag=2), 2, band)
    return with_remark(
        suppress_sent_alerts(alerts, sent, "previous_day"), MORNING_REMARK
    )


def midnight_cashout_early(
    net: DataFrame, early_net: DataFrame, days: DateRange, band: Band = MIDNIGHT_BAND
) -> DataFrame:
    """Detect midnight cash-outs a day earlier, using the full feed to date plus the evening batch.

    Postings in both feeds are deduplicated. Few accounts withdraw at night, so if the band requires a night
    withdrawal, both feeds are prefiltered to those accounts before the anti join.
    """
    full_df = materialize(
        _assign_run_dates(net, days, lag=1).filter("loaded <= table_date"),
        "day_and_night",
        **ZSTD_OPTIONS,
    )
    evening_df = _assign_run_dates(early_net, days, lag=1, evening=True).filter(
        "loaded = table_date"
    )
    if (band.get("night_atm_count", (None, None))[0] or 0) > 0:
        night_withdrawals = full_df.unionByName(evening_df).filter(
            "is_night AND is_atm"
        )
        candidates = MemberSet(
            night_withdrawals.select(*ACCOUNT_DAY_KEYS).distinct(), "likely_days"
        )
        full_df = candidates.keep(full_df)
        evening_df = candidates.keep(evening_df)
    evening_only_df = anti_join(
        evening_df, full_df, ["table_date", *POSTING_DEDUP_KEYS], nulls_match=True
    )
    return with_remark(
        _find_midnight_cashouts(full_df.unionByName(evening_only_df), 1, band),
        EVENING_REMARK,
    )
