"""Same-day cash-out rules on single-batch metrics: funds deposited and withdrawn by ATM on the same day.

Each rule filters the daily metrics first to keep the holder and status joins small.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.clock import seconds_between
from ledgerwatch.functions.money import safe_ratio
from ledgerwatch.operators.filters import (
    Band,
    filter_by_bands,
    in_band,
    drop_missing_keys,
    filter_by_dates,
)
from ledgerwatch.periods import DateRange
from ledgerwatch.prepare.flows import (
    MetricsFn,
    account_day_flows,
    aggregate_days_in_bands,
    likely_days,
)
from ledgerwatch.prepare.profiles import with_holder
from ledgerwatch.prepare.warnings import ACCOUNT_DAY_KEYS, with_status
from ledgerwatch.rules.suppression import (
    EVENING_REMARK,
    MORNING_REMARK,
    suppress_sent_alerts,
    with_remark,
)

# Threshold bands for each rule. Ratios are outflow divided by inflow.
_FEW_WITHDRAWALS_BAND = {
    "closing": (None, 1000),
    "atm_count": (2, 3),
    "atm_total": (68840, 100120),
    "out_total": (94000, 106000),
    "out_ratio": (0.61, 1.22),
}
PASS_THROUGH_BANDS = (
    {
        "large_in_count": (2, 2),
        "large_in_total": (79682, 99999),
        **_FEW_WITHDRAWALS_BAND,
    },
    {
        "large_in_count": (3, 8),
        "large_in_total": (79682, 123492),
        **_FEW_WITHDRAWALS_BAND,
    },
    {
        "large_in_count": (2, 3),
        "large_in_total": (83058, 102600),
        "closing": (None, 1000),
        "atm_count": (4, 10),
        "atm_total": (99776, 100045),
        "out_ratio": (0.97, 1.55),
    },
)
SEGMENT_BANDS = {
    "is_domestic": {
        "large_in_count": (2, 5),
        "large_in_total": (68178, 105994),
        "closing": (None, 40000),
        "atm_count": (3, 7),
        "out_total": (85000, 102047),
        "out_ratio": (0, 3.62),
    },
    "is_foreign": {
        "large_in_count": (1, 8),
        "large_in_total": (86000, 102437),
        "closing": (None, 40000),
        "atm_count": (2, 8),
        "out_total": (90000, 101074),
        "out_ratio": (0.92, 1.01),
    },
}
ROUND_AMOUNT_BAND = {
    "round_in_count": (1, 10),
    "round_in_total": (42133, 150933),
    "closing": (None, 16208),
    "atm_count": (2, 8),
    "atm_total": (81316, 100035),
    "atm_ratio": (0.77, 2.00),
}
RAPID_BAND = {
    "in_total": (95000, None),
    "lower_balance": (None, 1000),
    "atm_pct": (90, None),
    "gap_minutes": (0, 30),
}

PASS_THROUGH_METRICS = (
    "closing",
    "large_in_count",
    "large_in_total",
    "atm_count",
    "atm_total",
    "out_total",
)


def _with_out_ratio(flows: DataFrame, days: DateRange) -> DataFrame:
    return filter_by_dates(flows, days).withColumn(
        "out_ratio", safe_ratio("out_total", "large_in_total")
    )


def compute_pass_through_metrics(flows: DataFrame, days: DateRange) -> DataFrame:
    """The daily figures as the pass-through bands see them: with ``out_ratio``, and an overdraft counting as empty."""
    return _with_out_ratio(flows, days).withColumn(
        "closing", F.expr("greatest(closing, 0)")
    )


def find_drained_accounts(
    net: DataFrame, days: DateRange, bands: Sequence[Band] = PASS_THROUGH_BANDS
) -> DataFrame:
    """The account-days within the pass-through bands, before any is withheld."""
    drained = aggregate_days_in_bands(
        net,
        lambda postings: compute_pass_through_metrics(
            account_day_flows(postings), days
        ),
        bands,
    )
    return drained.select(*ACCOUNT_DAY_KEYS, *PASS_THROUGH_METRICS, "out_ratio")


def pass_through_early(
    net: DataFrame, days: DateRange, bands: Sequence[Band] = PASS_THROUGH_BANDS
) -> DataFrame:
    """Flag accounts in the evening feed that received large deposits and were drained by ATM."""
    return with_remark(
        find_drained_accounts(net, days, bands).drop("out_ratio"), EVENING_REMARK
    )


def pass_through(
    net: DataFrame,
    sent: DataFrame,
    days: DateRange,
    bands: Sequence[Band] = PASS_THROUGH_BANDS,
) -> DataFrame:
    """Flag accounts that received large deposits and were drained by ATM, unless alerted the previous evening."""
    return with_remark(
        suppress_sent_alerts(
            find_drained_accounts(net, days, bands), sent, "previous_day"
        ),
        MORNING_REMARK,
    )


def _enrich_account_days(
    net: DataFrame,
    holders: DataFrame,
    status: DataFrame,
    metrics_fn: MetricsFn,
    bands: Collection[Band],
) -> DataFrame:
    """Join holder and status to the account-days within the bands. Join inputs are pre-filtered to candidates."""
    candidates = likely_days(net, metrics_fn, bands)
    matched = filter_by_bands(metrics_fn(candidates.keep(net)), bands)
    return with_status(
        with_holder(matched, candidates.by("act_no").keep(holders)),
        candidates.keep(status),
        "status",
    )


def _find_segment_cashouts(
    net: DataFrame,
    holders: DataFrame,
    status: DataFrame,
    days: DateRange,
    bands: Mapping[str, Band],
) -> DataFrame:
    def compute_metrics(postings: DataFrame) -> DataFrame:
        return _with_out_ratio(account_day_flows(postings), days)

    candidates = _enrich_account_days(
        net, holders, status, compute_metrics, bands.values()
    )
    in_segment_band = F.lit(False)
    for segment, band in bands.items():
        in_segment_band |= F.col(segment) & in_band(band)
    return candidates.filter(in_segment_band).selectExpr(
        *ACCOUNT_DAY_KEYS,
        "coalesce(age, 0) AS age",
        "ocup_code",
        "nation_code",
        "is_foreign",
        "status",
        "large_in_count",
        "large_in_total",
        "atm_count",
        "out_total",
        "out_ratio",
        "closing",
    )


def segment_cashout_early(
    net: DataFrame,
    holders: DataFrame,
    status: DataFrame,
    days: DateRange,
    bands: Mapping[str, Band] = SEGMENT_BANDS,
) -> DataFrame:
    """Flag evening cash-outs within the band for the holder's segment (domestic or foreign)."""
    return with_remark(
        _find_segment_cashouts(net, holders, status, days, bands), EVENING_REMARK
    )


def segment_cashout(
    net: DataFrame,
    holders: DataFrame,
    status: DataFrame,
    sent: DataFrame,
    days: DateRange,
    bands: Mapping[str, Band] = SEGMENT_BANDS,
) -> DataFrame:
    """Flag cash-outs within the band for the holder's segment, excluding accounts with any evening alert to date."""
    alerts = _find_segment_cashouts(net, holders, status, days, bands)
    return with_remark(suppress_sent_alerts(alerts, sent, "ever"), MORNING_REMARK)


def round_amount_cashout(
    net: DataFrame,
    holders: DataFrame,
    status: DataFrame,
    days: DateRange,
    band: Band = ROUND_AMOUNT_BAND,
) -> DataFrame:
    """Flag foreign customers' accounts whose deposits in whole thousands were withdrawn by ATM."""

    def compute_metrics(postings: DataFrame) -> DataFrame:
        return account_day_flows(postings, days).withColumn(
            "atm_ratio", safe_ratio("atm_total", "round_in_total")
        )

    return _enrich_account_days(
        net, holders.filter("is_foreign"), status, compute_metrics, [band]
    ).selectExpr(
        *ACCOUNT_DAY_KEYS,
        "coalesce(age, 0) AS age",
        "ocup_code",
        "nation_code",
        "status",
        "round_in_count",
        "round_in_total",
        "atm_count",
        "atm_total",
        "closing",
    )


def rapid_cashout(
    net: DataFrame,
    holders: DataFrame,
    status: DataFrame,
    days: DateRange,
    band: Band = RAPID_BAND,
) -> DataFrame:
    """Flag low-balance accounts where withdrawals begin soon after the first deposit.

    Payroll accounts are excluded because this pattern is normal for them.
    """

    def compute_metrics(postings: DataFrame) -> DataFrame:
        flows = account_day_flows(postings, days).withColumn(
            "gap_seconds", seconds_between("first_in", "first_atm")
        )
        return flows.withColumns(
            {
                "lower_balance": F.least("opening", "closing"),
                "atm_pct": safe_ratio("atm_total", "in_total", scale=100),
                "gap_minutes": safe_ratio("gap_seconds", "60"),
            }
        )

    alerts = _enrich_account_days(
        drop_missing_keys(net, "dr_flg"),
        holders.filter("NOT is_payroll"),
        status,
        compute_metrics,
        [band],
    )
    return alerts.select(
        *ACCOUNT_DAY_KEYS,
        "age",
        "ocup_code",
        "status",
        "in_total",
        "atm_total",
        "atm_pct",
        "opening",
        "closing",
        "gap_minutes",
    )
