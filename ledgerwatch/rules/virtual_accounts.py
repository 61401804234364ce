"""Rules for transfers to virtual accounts, which hide the real payee."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerwatch import codes
from ledgerwatch.functions.money import safe_ratio
from ledgerwatch.operators.aggregates import count_where, aggregate_by_key, sum_where
from ledgerwatch.operators.filters import Band, filter_by_bands
from ledgerwatch.periods import DateRange
from ledgerwatch.prepare.flows import (
    closing_balance,
    aggregate_days_in_bands,
    filter_by_load_date,
)
from ledgerwatch.prepare.warnings import ACCOUNT_DAY_KEYS

BURST_BAND = {"virtual_out_count": (3, None), "out_ratio": (0.90, None)}
DRAIN_BAND = {
    "virtual_count": (1, None),
    "closing": (None, 3000),
    "out_ratio": (0.90, None),
}

_IS_VIRTUAL = f"bnk_id = '{codes.VIRTUAL_ACCOUNT_BANK}' AND is_102_act = '1'"
_IS_INCOME = f"is_large AND is_credit AND func_code <> '{codes.UNCOUNTED_CREDIT}'"


def virtual_account_burst(
    net: DataFrame, days: DateRange, band: Band = BURST_BAND
) -> DataFrame:
    """Flag accounts that sent most of a batch's large credits to virtual accounts in several large transfers."""
    metrics = aggregate_by_key(
        filter_by_load_date(net, days).filter(
            f"is_large AND (is_credit OR {_IS_VIRTUAL})"
        ),
        ACCOUNT_DAY_KEYS,
        virtual_count=count_where(_IS_VIRTUAL),
        virtual_out_count=count_where(f"is_outflow AND {_IS_VIRTUAL}"),
        virtual_out_total=sum_where(f"is_outflow AND {_IS_VIRTUAL}"),
        credit_total=sum_where(_IS_INCOME),
    )
    return filter_by_bands(
        metrics.withColumn(
            "out_ratio", safe_ratio("virtual_out_total", "credit_total")
        ),
        [band],
    )


def virtual_account_drain(
    net: DataFrame, days: DateRange, band: Band = DRAIN_BAND
) -> DataFrame:
    """Flag accounts that transacted with a virtual account and were drained through any channel in the same batch."""

    def compute_metrics(postings: DataFrame) -> DataFrame:
        return aggregate_by_key(
            postings,
            ACCOUNT_DAY_KEYS,
            virtual_count=count_where(_IS_VIRTUAL),
            debit_total=sum_where("is_large AND is_debit"),
            credit_total=sum_where(_IS_INCOME),
            closing=closing_balance(),
        ).withColumn("out_ratio", safe_ratio("debit_total", "credit_total"))

    return aggregate_days_in_bands(
        filter_by_load_date(net, days), compute_metrics, [band]
    ).drop("virtual_count")
