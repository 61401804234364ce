"""Entry points for the rules. Each writes a rule's output for all run dates in the study period and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators.sets import union_all
from ledgerwatch.plans import catalog
from ledgerwatch.rules.pairs import batch_cashout_pairs
from ledgerwatch.workbench import build_clustered_net_ledger, publish_model


def pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts that received large deposits and were drained by ATM within one batch."""
    return publish_model(spark, data_dir, catalog.pass_through)


def pass_through_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pass-through accounts one night earlier, using the partial evening feed."""
    return publish_model(spark, data_dir, catalog.pass_through_early)


def segment_cashout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag same-day cash-outs, with separate thresholds for domestic and foreign customers."""
    return publish_model(spark, data_dir, catalog.segment_cashout)


def segment_cashout_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cash-outs by customer segment, using the evening feed."""
    return publish_model(spark, data_dir, catalog.segment_cashout_early)


def round_amount_cashout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag foreign customers' accounts whose deposits in whole thousands are withdrawn by ATM within one batch."""
    return publish_model(spark, data_dir, catalog.round_amount_cashout)


def midnight_cashout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts that reach the daily ATM limit and withdraw again just after midnight."""
    return publish_model(spark, data_dir, catalog.midnight_cashout)


def midnight_cashout_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag withdrawals across midnight one day earlier, by adding the evening batch to the full feed."""
    return publish_model(spark, data_dir, catalog.midnight_cashout_early)


def rapid_cashout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag low-balance accounts where ATM withdrawals start within 30 minutes of large deposits."""
    return publish_model(spark, data_dir, catalog.rapid_cashout)


def paired_cashout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts where non-round deposits are repeatedly withdrawn by ATM within 20 minutes."""
    return publish_model(spark, data_dir, catalog.paired_cashout)


def paired_cashout_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag repeated deposit and withdrawal pairs, using the evening feed."""
    return publish_model(spark, data_dir, catalog.paired_cashout_early)


def quick_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag low-activity accounts whose previous-day deposits were withdrawn in cash within 30 minutes."""
    return publish_model(spark, data_dir, catalog.quick_withdrawal)


def micro_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag low-balance accounts that test several payees with micro-transfers that are then reversed."""
    return publish_model(spark, data_dir, catalog.micro_reversals)


def probe_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag one-unit test deposits into accounts with a low balance or a foreign or low-income holder."""
    return publish_model(spark, data_dir, catalog.probe_deposit)


def small_in_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag migrant workers' accounts where a small machine deposit is withdrawn within 30 minutes."""
    return publish_model(spark, data_dir, catalog.small_in_out)


def virtual_account_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts that send most of a day's credits to virtual accounts in three or more transfers."""
    return publish_model(spark, data_dir, catalog.virtual_account_burst)


def virtual_account_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts that transacted with a virtual account and were drained in the same batch."""
    return publish_model(spark, data_dir, catalog.virtual_account_drain)


def senior_max_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag senior savers who withdrew the cash limit on three consecutive days, with contact details for outreach."""
    return publish_model(spark, data_dir, catalog.senior_max_withdrawals)


def release_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts recently released from control by the risky changes made since release."""
    return publish_model(spark, data_dir, catalog.release_score)


def release_score_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag released accounts with a score of at least 85."""
    return publish_model(spark, data_dir, catalog.release_score_high)


def released_repeat_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cash-out alerts for recently released accounts with a high score."""
    return publish_model(spark, data_dir, catalog.released_repeat_alert)


def released_repeat_alert_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evening cash-out alerts for recently released accounts with a high score."""
    return publish_model(spark, data_dir, catalog.released_repeat_alert_early)


def model_score_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route recently released accounts to control or email follow-up based on an external model's score."""
    return publish_model(spark, data_dir, catalog.model_score_triage)


def clustered_cashout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair net ledger deposits with their withdrawals within 20 minutes, using the ledger bucketed by account."""
    return union_all(
        map(batch_cashout_pairs, build_clustered_net_ledger(spark, data_dir))
    )
