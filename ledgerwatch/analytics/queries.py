"""Predefined analytics queries over the full study period."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.analytics import bands, behaviour, cases, fraud_model, quality, tuning
from ledgerwatch.operators.filters import filter_latest_batch, filter_by_dates
from ledgerwatch.operators.membership import MemberSet
from ledgerwatch.operators.sets import union_with_source
from ledgerwatch.periods import DateRange
from ledgerwatch.plans.catalog import ACCOUNT_RULES, early_net_ledger, net_ledger
from ledgerwatch.plans.desk import Desk
from ledgerwatch.prepare.flows import account_day_flows
from ledgerwatch.prepare.netting import net_reversals
from ledgerwatch.prepare.warnings import (
    ACCOUNT_DAY_KEYS,
    extract_warning_events,
    warning_status,
)
from ledgerwatch.storage import materialize
from ledgerwatch.workbench import (
    REPORT_DATE,
    REPORT_DAY,
    RUN_DATES,
    open_desk,
    open_feeds,
)

log = logging.getLogger(__name__)


def _union_rule_alerts(pipeline: Desk) -> DataFrame:
    alerts_by_rule = pipeline.preview(ACCOUNT_RULES, RUN_DATES)
    return union_with_source(
        {
            rule.name: df.select(*ACCOUNT_DAY_KEYS)
            for rule, df in alerts_by_rule.items()
        },
        "rule_name",
    )


def account_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts from all rules and run dates into one ranked case per account."""
    pipeline = open_desk(spark, data_dir)
    status_df = warning_status(pipeline.feeds["warning_flags"], REPORT_DAY)
    return cases.account_alert_summary(
        _union_rule_alerts(pipeline), status_df, REPORT_DATE
    )


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the rules over all run dates, and measure how often a warning followed their alerts."""
    pipeline = open_desk(spark, data_dir)
    warnings_df = extract_warning_events(pipeline.feeds["warning_flags"])
    return cases.rule_backtest(
        _union_rule_alerts(pipeline), warnings_df, [rule.name for rule in ACCOUNT_RULES]
    )


def missed_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each warning, whether a rule had flagged the account and the outflow after the first alert."""
    pipeline = open_desk(spark, data_dir)
    date_range = RUN_DATES.reach_back(cases.CONFIRMATION_DAYS)
    warnings_df = filter_by_dates(
        extract_warning_events(pipeline.feeds["warning_flags"]), RUN_DATES, "warn_date"
    )
    warned_accounts = MemberSet(warnings_df, "warnings", keys=["act_no"])
    flows_df = account_day_flows(
        warned_accounts.keep(net_reversals(pipeline.feeds["ledger"], date_range))
    )
    return cases.missed_warnings(
        warned_accounts.members, _union_rule_alerts(pipeline), flows_df
    )


def identifier_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and malformed account numbers, customer IDs and birth dates in each batch."""
    feeds = open_feeds(spark, data_dir)
    audits = {
        name: quality.audit_formats(feeds[name], patterns)
        for name, patterns in quality.IDENTIFIER_FORMATS.items()
    }
    return union_with_source(audits, "table_name")


def early_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the evening feed with the full feed, reporting daily coverage and unmatched postings."""
    feeds = open_feeds(spark, data_dir)
    return quality.early_feed_reconciliation(feeds["ledger"], feeds["early_ledger"])


def flow_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-day to 180-day activity ratios from the ledger instead of sourcing them from a vendor."""
    return behaviour.flow_ratio_features(
        net_reversals(open_feeds(spark, data_dir)["ledger"])
    )


def approx_entity_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts per IP and device to identify allow list candidates."""
    return behaviour.entity_fanout(open_feeds(spark, data_dir)["channel_log"])


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of the daily account metrics for comparison with rule thresholds."""
    return behaviour.flow_quantiles(
        account_day_flows(net_reversals(open_feeds(spark, data_dir)["ledger"]))
    )


def account_fraud_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 1, 20)
) -> DataFrame:
    """Train a model to predict which accounts unmarked at ``cutoff`` are marked on the report date, and score them all.

    The model is saved, then reloaded for scoring. Evaluation metrics are written to ``model_quality`` and logged.
    """
    pipeline = open_desk(spark, data_dir)
    features_df = fraud_model.build_account_features(pipeline.feeds, cutoff)
    labelled_df = materialize(
        fraud_model.with_label_and_split(
            features_df, pipeline.feeds["warning_flags"], REPORT_DATE
        ),
        "features",
    )
    model_location = pipeline.warehouse.root / "models" / f"account_fraud_{cutoff}"
    fraud_model.train(labelled_df.filter("split = 'train'"), model_location)
    scored_df = fraud_model.score(labelled_df, model_location).select(
        "act_no", "split", "label", "score"
    )

    metrics_table = pipeline.warehouse.table("model_quality")
    metrics_table.write_batch(
        fraud_model.quality(scored_df).withColumn("table_date", F.lit(cutoff)),
        DateRange.day(cutoff),
    )
    log.info(
        "Fraud model on held-out accounts: %s",
        metrics_table.read().filter("split = 'test'").first(),
    )
    return scored_df


def learned_cashout_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn bands from account-days that preceded a warning, and report each band's precision on held-out accounts."""
    feeds = open_feeds(spark, data_dir)
    flows_df = account_day_flows(net_reversals(feeds["ledger"]))
    examples_df = materialize(
        bands.build_cashout_examples(flows_df, feeds["warning_flags"]), "examples"
    )
    return bands.evaluate_bands(
        examples_df, bands.learn_bands(examples_df.filter("split = 'train'"))
    )


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily feed's batch size with its trailing average, counting missing batches as zero."""
    feeds = open_feeds(spark, data_dir)
    daily_feed_names = (
        "ledger",
        "early_ledger",
        "warning_flags",
        "account_changes",
        "channel_log",
        "model_scores",
    )
    return quality.feed_completeness(
        {name: feeds[name] for name in daily_feed_names}, RUN_DATES
    )


def posting_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving, undated and future-dated postings in each ledger batch."""
    return quality.posting_lateness(open_feeds(spark, data_dir)["ledger"])


def resent_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings in the full feed."""
    return quality.resent_postings(open_feeds(spark, data_dir)["ledger"])


def balance_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose balance does not reconcile with the previous posting, and report the discrepancy."""
    return quality.balance_chain_breaks(open_feeds(spark, data_dir)["ledger"])


def pass_through_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-days that escape the pass-through rule by a single limit, and which limit that is."""
    return tuning.find_near_misses(
        account_day_flows(net_reversals(open_feeds(spark, data_dir)["ledger"])),
        RUN_DATES,
    )


def evening_alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evening, how many pass-through alerts the full feed confirmed, and how many only it found."""
    net_ledgers = open_desk(spark, data_dir).preview(
        [early_net_ledger, net_ledger], RUN_DATES
    )
    return tuning.evening_alert_outcomes(
        net_ledgers[early_net_ledger],
        net_ledgers[net_ledger],
        RUN_DATES & RUN_DATES.shift(-1),
    )


def cash_limit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that reached the daily cash withdrawal limit, with the number of such days and the peak daily total."""
    return tuning.cash_limit_days(net_reversals(open_feeds(spark, data_dir)["ledger"]))


def allow_list_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find widely shared IPs and devices that are not on an allow list, with their percentage of marked accounts."""
    feeds = open_feeds(spark, data_dir)
    status_df = warning_status(feeds["warning_flags"], REPORT_DAY)
    return tuning.allow_list_candidates(
        feeds["channel_log"], status_df, feeds["lookup_lists"], REPORT_DATE
    )


def branch_warning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged accounts per branch in the latest available warning batch."""
    return cases.branch_warning_summary(
        warning_status(
            filter_latest_batch(open_feeds(spark, data_dir)["warning_flags"])
        )
    )


def posting_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ledger volume by function code, showing whether the rules classify each code as a flow."""
    return tuning.posting_code_coverage(open_feeds(spark, data_dir)["ledger"])
