"""Data quality checks for the source feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch import codes
from ledgerwatch.functions.identity import (
    ACCOUNT_FORMAT,
    BIRTH_DATE_FORMAT,
    CUSTOMER_ID_FORMAT,
)
from ledgerwatch.functions.money import safe_ratio
from ledgerwatch.operators.aggregates import count_where, aggregate_by_key
from ledgerwatch.operators.filters import (
    drop_missing_keys,
    filter_by_dates,
    validate_formats,
)
from ledgerwatch.operators.sequences import with_previous_row
from ledgerwatch.operators.sets import union_with_source
from ledgerwatch.periods import DateRange
from ledgerwatch.prepare.netting import (
    LOOKBACK_DAYS,
    POSTING_DEDUP_KEYS,
    with_posting_time,
)

IDENTIFIER_FORMATS = {
    "ledger": {"act_no": ACCOUNT_FORMAT},
    "account_master": {"act_no": ACCOUNT_FORMAT, "id": CUSTOMER_ID_FORMAT},
    "customer_master": {"id": CUSTOMER_ID_FORMAT, "birth_date": BIRTH_DATE_FORMAT},
}


def audit_formats(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Count missing, malformed and valid values per column and batch."""
    count_exprs = [
        f"struct('{name}' AS column_name, count_if({name} <> '') AS present, count_if({name}_valid) AS valid_count)"
        for name in patterns
    ]
    validated_df = validate_formats(df, patterns)
    batch_counts_df = aggregate_by_key(
        validated_df,
        ["table_date"],
        row_count="count(*)",
        tallies=f"array({', '.join(count_exprs)})",
    )
    return batch_counts_df.selectExpr("*", "inline(tallies)").selectExpr(
        "column_name",
        "table_date",
        "row_count",
        "row_count - present AS missing_count",
        "present - valid_count AS malformed_count",
        "valid_count",
    )


def early_feed_reconciliation(ledger: DataFrame, early_ledger: DataFrame) -> DataFrame:
    """Reconcile the evening feed with the full feed, reporting coverage and unmatched postings per event date.

    Duplicates are matched one-to-one by comparing each posting's count in both feeds instead of joining them.
    """
    combined_df = union_with_source(
        {"full": ledger, "early": early_ledger}, "feed"
    ).filter("cpu_date IS NOT NULL")
    postings_df = with_posting_time(combined_df)
    posting_counts_df = aggregate_by_key(
        postings_df,
        POSTING_DEDUP_KEYS,
        early=count_where("feed = 'early'"),
        full=count_where("feed = 'full'"),
    )
    daily_counts_df = aggregate_by_key(
        posting_counts_df,
        ["cpu_date"],
        early_count=F.sum("early"),
        full_count=F.sum("full"),
        matched_count=F.sum(F.least("early", "full")),
    )
    return daily_counts_df.withColumns(
        {
            "early_only_count": F.expr("early_count - matched_count"),
            "full_only_count": F.expr("full_count - matched_count"),
            "coverage_pct": safe_ratio("matched_count", "full_count", scale=100),
        }
    )


def feed_completeness(
    feeds: Mapping[str, DataFrame], date_range: DateRange, baseline_days: int = 7
) -> DataFrame:
    """Compare each feed's daily row count with its trailing average, from its first batch in ``date_range`` onward.

    Missing batches count as zero rows. Jobs do not fail on a missing or partial batch, so this report surfaces them.
    """
    load_dates_df = filter_by_dates(
        union_with_source(
            {name: df.select("table_date") for name, df in feeds.items()}, "feed"
        ),
        date_range,
    )
    batch_counts_df = aggregate_by_key(
        load_dates_df, ["feed", "table_date"], row_count=F.count("*")
    )
    date_spine_df = aggregate_by_key(
        batch_counts_df, ["feed"], since="min(table_date)"
    ).select(
        "feed",
        date_range.each_between("since", f"DATE'{date_range.last}'").alias(
            "table_date"
        ),
    )
    baseline_window = (
        Window.partitionBy("feed").orderBy("table_date").rowsBetween(-baseline_days, -1)
    )
    return (
        date_spine_df.join(batch_counts_df, ["feed", "table_date"], "left")
        .fillna(0)
        .withColumns(
            {
                "rows_before": F.sum("row_count").over(baseline_window),
                "days_before": F.count("*").over(baseline_window),
            }
        )
        .withColumn(
            "pct_of_usual",
            safe_ratio("row_count * days_before", "rows_before", scale=100),
        )
        .drop("rows_before", "days_before")
    )


def posting_lateness(ledger: DataFrame) -> DataFrame:
    """Summarize posting arrival delays per batch. Late-arriving postings change alert lists that were already published."""
    return aggregate_by_key(
        ledger.selectExpr("table_date", "datediff(table_date, cpu_date) AS delay"),
        ["table_date"],
        row_count=F.count("*"),
        undated_count=count_where("delay IS NULL"),
        postdated_count=count_where("delay < 0"),
        late_count=count_where("delay > 1"),
        beyond_netting_count=count_where(f"delay > 1 + {LOOKBACK_DAYS}"),
        longest_delay_days=F.max("delay"),
    )


def resent_postings(ledger: DataFrame) -> DataFrame:
    """Find duplicate postings that were redelivered with new ``seq_id`` values. The rules do not deduplicate them."""
    posting_counts_df = aggregate_by_key(
        with_posting_time(drop_missing_keys(ledger, "act_no")),
        POSTING_DEDUP_KEYS,
        copy_count=F.count("*"),
        first_seq_id=F.min("seq_id"),
        first_loaded=F.min("table_date"),
        last_loaded=F.max("table_date"),
    )
    return posting_counts_df.filter("copy_count > 1")


def balance_chain_breaks(ledger: DataFrame) -> DataFrame:
    """Find postings whose balance does not reconcile with the account's previous one that day, suggesting a missing posting."""
    timestamped_df = with_posting_time(drop_missing_keys(ledger, "act_no")).filter(
        "ts IS NOT NULL"
    )
    signed_amount = f"CASE dr_flg WHEN '{codes.CREDIT}' THEN txn_amt WHEN '{codes.DEBIT}' THEN -txn_amt END"
    postings_df = timestamped_df.selectExpr(
        "seq_id", "act_no", "cpu_date", "ts", "ps_bal", f"{signed_amount} AS movement"
    )
    return (
        with_previous_row(postings_df, ["act_no", "cpu_date"], ["seq_id", "ps_bal"])
        .selectExpr(
            "seq_id",
            "act_no",
            "ts",
            "ps_bal",
            "previous.seq_id AS previous_seq_id",
            "ps_bal - previous.ps_bal - movement AS unexplained",
        )
        .filter("unexplained <> 0")
    )
