"""Netting: remove reversals and the postings they cancel, so that rules see only actual money movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import codes
from ledgerwatch.functions.clock import event_time, seconds_between
from ledgerwatch.functions.text import flag
from ledgerwatch.operators.aggregates import select_distinct
from ledgerwatch.operators.filters import filter_by_dates
from ledgerwatch.operators.membership import MemberSet
from ledgerwatch.operators.sequences import match_nearest_prior
from ledgerwatch.periods import ALL_DAYS, DateRange

LOOKBACK_DAYS = 3
"""Number of earlier daily batches to search for a reversal's original posting."""

POSTING_DEDUP_KEYS = (
    "cpu_date",
    "ts",
    "act_no",
    "func_code",
    "dr_flg",
    "txn_amt",
    "ps_bal",
)
"""Natural key for deduplicating postings across the evening and full feeds, whose ``seq_id`` values are unrelated."""

_AMOUNT_MATCH_KEYS = ("act_no", "txn_amt", "cur")
_REVERSAL_SEARCH_KEYS = (*_AMOUNT_MATCH_KEYS, "batch", "reversal_flg")
_TIE_BREAK_COLUMNS = ("txn_name", "channel_flg", "func_code", "cd_flg")


def is_reversal() -> Column:
    return flag(F.col("txn_name").contains(codes.REVERSAL_MARK))


def with_posting_time(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("ts", event_time("cpu_date", "txn_time"))


def _build_reversal_set(ledger: DataFrame, days: DateRange) -> MemberSet:
    reversals = with_posting_time(
        filter_by_dates(ledger, days).filter(is_reversal())
    ).selectExpr(
        "seq_id",
        "ts",
        "table_date AS batch",
        "dr_flg AS reversal_flg",
        *_AMOUNT_MATCH_KEYS,
        *_TIE_BREAK_COLUMNS,
    )
    return MemberSet(reversals, "reversals", keys=_AMOUNT_MATCH_KEYS)


def _find_original_postings(
    reversals: MemberSet, ledger: DataFrame, days: DateRange
) -> DataFrame:
    """Match each distinct reversal to the nearest earlier opposite posting with the same account, amount and currency.

    Reversals that also have the same batch and direction share one search key. This limits join fan-out
    to a few rows per posting, regardless of how many reversals the account has.
    """
    search_keys = select_distinct(reversals.members, *_REVERSAL_SEARCH_KEYS).selectExpr(
        "*", f"explode(sequence(batch - {LOOKBACK_DAYS}, batch)) AS table_date"
    )
    candidates = (
        reversals.narrow(filter_by_dates(ledger, days.reach_back(LOOKBACK_DAYS)))
        .join(search_keys, [*_AMOUNT_MATCH_KEYS, "table_date"])
        .filter("dr_flg <> reversal_flg")
    )
    return match_nearest_prior(
        reversals.members,
        with_posting_time(candidates),
        _REVERSAL_SEARCH_KEYS,
        _TIE_BREAK_COLUMNS,
        carry=["table_date"],
    )


def net_reversals(ledger: DataFrame, days: DateRange = ALL_DAYS) -> DataFrame:
    """Return the net ledger for the batches loaded on ``days``, with all input columns plus ``ts``.

    Every reversal is dropped, matched or not. Its original is dropped only if it is in the same batch, so a
    netted batch never changes. Matching runs eagerly and its results are materialized. Regardless of the
    number of matches, only candidate postings are shuffled.
    """
    originals = _find_original_postings(_build_reversal_set(ledger, days), ledger, days)
    cancelled = MemberSet(
        originals.filter("match.table_date = batch").select("match.seq_id"), "cancelled"
    )
    return with_posting_time(
        cancelled.drop(filter_by_dates(ledger, days).filter(~is_reversal()))
    )


def match_reversals(ledger: DataFrame, days: DateRange = ALL_DAYS) -> DataFrame:
    """Return every reversal with its original posting, if any, and their agreement score."""
    reversals = _build_reversal_set(ledger, days)
    join_key = (
        f"struct({', '.join([*_REVERSAL_SEARCH_KEYS, 'ts', *_TIE_BREAK_COLUMNS])})"
    )
    originals = _find_original_postings(reversals, ledger, days).selectExpr(
        f"{join_key} AS identity", "match"
    )
    return reversals.members.join(
        originals, F.expr(f"{join_key} = identity"), "left"
    ).select(
        "seq_id",
        F.col("batch").alias("table_date"),
        "act_no",
        "txn_amt",
        F.col("match.seq_id").alias("original_seq_id"),
        seconds_between("match.ts", "ts").alias("gap_seconds"),
        "match.agreement",
        flag("match.table_date = batch").alias("same_batch"),
    )
