"""Case prioritization and rule backtesting across all rules and run dates.

``alerts`` has one row per alert, with ``rule_name``, ``table_date`` and ``act_no``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch import codes
from ledgerwatch.functions.identity import branch_prefix
from ledgerwatch.functions.money import safe_ratio
from ledgerwatch.operators.aggregates import (
    count_where,
    concat_distinct,
    aggregate_by_key,
    sum_where,
)
from ledgerwatch.operators.joins import join_lookback
from ledgerwatch.operators.sequences import with_global_row_number
from ledgerwatch.prepare.warnings import ACCOUNT_DAY_KEYS, with_status

CONFIRMATION_DAYS = 30


def account_alert_summary(
    alerts: DataFrame, status: DataFrame, as_of_date: date
) -> DataFrame:
    """Return one case per alerted account, ranked by distinct rule count, with its status on ``as_of_date``.

    The ``collect_set`` results per account are bounded by the number of rules and the number of dates.
    """
    cases_df = aggregate_by_key(
        alerts,
        ["act_no"],
        alert_count=F.count("*"),
        rule_count=F.size(F.collect_set("rule_name")).cast("bigint"),
        day_count=F.size(F.collect_set("table_date")).cast("bigint"),
        rules=concat_distinct("rule_name", ","),
        first_alert=F.min("table_date"),
        last_alert=F.max("table_date"),
    )
    enriched_df = with_status(
        cases_df.withColumn("table_date", F.lit(as_of_date)), status, "status", "marked"
    ).drop("table_date")
    return with_global_row_number(
        enriched_df,
        [F.desc("rule_count"), F.desc("alert_count"), F.asc("act_no")],
        "case_rank",
    )


def with_warning_lead(
    df: DataFrame, warnings: DataFrame, max_lead_days: int = CONFIRMATION_DAYS
) -> DataFrame:
    """Add ``lead_days``, the days from ``table_date`` to the account's next warning (null if none in ``max_lead_days``).

    ``warnings`` is much smaller than ``df``, so it is the side that is exploded over the preceding dates.
    """
    exploded_df = warnings.select(
        "act_no",
        "warn_date",
        F.explode(F.expr(f"sequence(0, {max_lead_days})")).alias("lead_days"),
    )
    lead_times_df = aggregate_by_key(
        exploded_df,
        ["act_no", F.expr("warn_date - lead_days AS table_date")],
        lead_days=F.min("lead_days"),
    )
    return df.join(lead_times_df, ["act_no", "table_date"], "left")


def rule_backtest(
    alerts: DataFrame, warnings: DataFrame, rule_names: Sequence[str]
) -> DataFrame:
    """Compute each rule's precision and mean lead time. An alert is confirmed if a warning follows within 30 days."""
    account_stats_df = aggregate_by_key(
        with_warning_lead(alerts, warnings),
        ["rule_name", "act_no"],
        alerts=F.count("*"),
        confirmed=F.count("lead_days"),
        lead_days=F.sum("lead_days"),
    )
    rule_stats_df = aggregate_by_key(
        account_stats_df,
        ["rule_name"],
        alert_count=F.sum("alerts"),
        account_count=F.count("*"),
        confirmed_count=F.sum("confirmed"),
        mean_lead_days=F.try_divide(F.sum("lead_days"), F.sum("confirmed")),
    )
    all_rules_df = alerts.sparkSession.range(1).select(
        F.explode(F.lit(list(rule_names))).alias("rule_name")
    )
    count_cols = ["alert_count", "account_count", "confirmed_count"]
    precision = safe_ratio("confirmed_count", "alert_count", scale=100).alias(
        "precision_pct"
    )
    report_df = all_rules_df.join(rule_stats_df, "rule_name", "left").fillna(
        0, count_cols
    )
    return report_df.select("rule_name", *count_cols, precision, "mean_lead_days")


def missed_warnings(
    warnings: DataFrame, alerts: DataFrame, flows: DataFrame
) -> DataFrame:
    """Summarize alerts and outflows (total and after the first alert) in each warning's 30-day lookback window.

    Alerts and ``account_day_flows`` are joined at account-day grain, so each warning matches at most 31 rows of each.
    """
    warning_keys_df = warnings.selectExpr("warn_date AS table_date", "act_no")
    group_keys = ["act_no", F.col("table_date").alias("alerted_on")]
    daily_alerts_df = aggregate_by_key(
        alerts, group_keys, alerts="count(*)", rules=concat_distinct("rule_name", ",")
    )
    alert_stats_df = aggregate_by_key(
        join_lookback(
            warning_keys_df,
            daily_alerts_df,
            "act_no",
            "alerted_on",
            CONFIRMATION_DAYS,
            keep_all=True,
        ),
        ACCOUNT_DAY_KEYS,
        is_missed="count(alerts) = 0",
        alert_count="coalesce(sum(alerts), 0)",
        first_alert="min(alerted_on)",
        first_rules="coalesce(min_by(rules, alerted_on), '')",
    )
    outflows_df = flows.selectExpr(
        "act_no", "table_date AS left_on", "out_total AS amount"
    )
    return aggregate_by_key(
        join_lookback(
            alert_stats_df,
            outflows_df,
            "act_no",
            "left_on",
            CONFIRMATION_DAYS,
            keep_all=True,
        ),
        [
            "act_no",
            F.col("table_date").alias("warn_date"),
            *alert_stats_df.columns[len(ACCOUNT_DAY_KEYS) :],
        ],
        out_total=sum_where("true"),
        out_after_alert=sum_where("left_on > first_alert"),
    )


def branch_warning_summary(status: DataFrame) -> DataFrame:
    """Count flagged accounts per day and branch. Mule recruiters operate locally, so new warnings tend to cluster."""
    return aggregate_by_key(
        status,
        ["table_date", branch_prefix("act_no").alias("branch")],
        flagged_count=F.count("*"),
        marked_count=count_where(f"effective_mark = '{codes.MARKED_FLAG}'"),
        controlled_count=count_where(f"status = '{codes.CONTROLLED}'"),
        recently_warned_count=count_where(
            f"warn_date >= table_date - {CONFIRMATION_DAYS}"
        ),
    )
