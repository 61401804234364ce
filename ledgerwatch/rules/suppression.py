"""Suppression of morning alerts that duplicate alerts already sent by the evening run."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.joins import anti_join
from ledgerwatch.prepare.warnings import ACCOUNT_DAY_KEYS

EVENING_REMARK = "earlyjob"
MORNING_REMARK = ""


def with_remark(alerts: DataFrame, remark: str) -> DataFrame:
    return alerts.withColumn("remark", F.lit(remark))


def suppress_sent_alerts(
    alerts: DataFrame, sent_alerts: DataFrame, scope: Literal["previous_day", "ever"]
) -> DataFrame:
    """Drop alerts for accounts alerted the previous evening or, for ``ever``, on any evening up to the run date."""
    if scope == "previous_day":
        return anti_join(
            alerts,
            sent_alerts.selectExpr("table_date + 1 AS table_date", "act_no"),
            ACCOUNT_DAY_KEYS,
        )
    if scope != "ever":
        raise ValueError(f"Unknown suppression scope: {scope}")
    first_sent = aggregate_by_key(
        sent_alerts, [F.col("act_no").alias("sent_act")], first_sent=F.min("table_date")
    )
    return alerts.join(
        first_sent,
        F.expr("act_no = sent_act AND first_sent <= table_date"),
        "left_anti",
    )
