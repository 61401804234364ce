"""Fraud model that predicts which accounts will be marked next, as a substitute for the third-party vendor model."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch import codes
from ledgerwatch.functions.clock import second_of_day
from ledgerwatch.functions.text import is_in
from ledgerwatch.operators.aggregates import (
    count_where,
    select_distinct,
    aggregate_by_key,
    sum_where,
)
from ledgerwatch.operators.filters import drop_missing_keys, filter_by_dates
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.periods import DateRange
from ledgerwatch.prepare.flows import closing_balance, filter_by_load_date
from ledgerwatch.prepare.logins import extract_trusted_logins
from ledgerwatch.prepare.masters import account_master_feed, customer_master_feed
from ledgerwatch.prepare.netting import is_reversal, with_posting_time
from ledgerwatch.prepare.profiles import with_customer_segments, with_ages
from ledgerwatch.prepare.warnings import warning_status, with_status
from ledgerwatch.sources.feeds import Feeds
from ledgerwatch.storage import Location

RECENT_DAYS = 14

_NON_FEATURE_COLUMNS = ("act_no", "split", "label")
_CONSTANT_SCORE = "constant_score"


def _build_posting_features(ledger: DataFrame, cutoff: date) -> DataFrame:
    postings_df = filter_by_load_date(
        with_posting_time(ledger), DateRange(date.min, cutoff)
    )
    is_recent = f"table_date > DATE'{cutoff}' - {RECENT_DAYS}"
    return aggregate_by_key(
        postings_df,
        ["act_no"],
        postings=F.count("*"),
        recent_postings=count_where(is_recent),
        large_inflows=count_where("is_inflow AND is_large"),
        recent_large_inflows=count_where(f"is_inflow AND is_large AND {is_recent}"),
        inflow=sum_where("is_inflow"),
        withdrawals=count_where("is_atm"),
        recent_withdrawals=count_where(f"is_atm AND {is_recent}"),
        withdrawn=sum_where("is_atm"),
        tiny_postings=count_where("amount < 100"),
        reversals=count_where(is_reversal()),
        night_postings=count_where(second_of_day("ts") < 6 * 3600),
        virtual_postings=count_where(F.col("bnk_id") == codes.VIRTUAL_ACCOUNT_BANK),
        other_bank_postings=count_where(~is_in("bnk_id", codes.OWN_BANK_IDS)),
        lowest_balance=F.min("balance"),
        closing=closing_balance(),
    )


def _build_login_features(
    channel_log: DataFrame, status: DataFrame, cutoff: date
) -> DataFrame:
    """Compute each account's distinct IP and device counts, and the highest marked-account percentage for each type."""
    logins_df = extract_trusted_logins(
        filter_by_dates(channel_log, DateRange(date.min, cutoff))
    )
    account_entities_df = logins_df.selectExpr(
        "act_no", "stack(2, 'ip', ip, 'device', device_id) AS (kind, entity)"
    )
    account_entities_df = select_distinct(
        drop_missing_keys(account_entities_df, "entity"),
        F.lit(cutoff).alias("table_date"),
        "act_no",
        "kind",
        "entity",
    )
    entity_risk_df = aggregate_by_key(
        with_status(account_entities_df, status, "marked"),
        ["kind", "entity"],
        taint="avg(100 * int(marked))",
    )
    return aggregate_by_key(
        join_lookup(account_entities_df, entity_risk_df, ["kind", "entity"]),
        ["act_no"],
        ips=count_where("kind = 'ip'"),
        devices=count_where("kind = 'device'"),
        ip_taint=F.expr("max(IF(kind = 'ip', taint, 0))"),
        device_taint=F.expr("max(IF(kind = 'device', taint, 0))"),
    )


def build_account_features(feeds: Feeds, cutoff: date) -> DataFrame:
    """Build point-in-time features for each account that is unmarked on ``cutoff``, using only rows loaded by then."""
    status_df = warning_status(feeds["warning_flags"], DateRange.day(cutoff))
    account_cols = ("id", "id_dup_no", "pba_int_code", "avl_bal", "open_date")
    accounts_df = account_master_feed(feeds["account_master"]).at(
        [cutoff], *account_cols
    )
    customers_df = customer_master_feed(feeds["customer_master"]).at(
        [cutoff], "id_type", "birth_date", "ocup_code", "nation_code"
    )
    profiles_df = join_lookup(
        accounts_df,
        drop_missing_keys(customers_df, "id"),
        ["table_date", "id", "id_dup_no"],
        "left",
    )
    return (
        with_status(
            with_ages(with_customer_segments(profiles_df)),
            status_df,
            "marked",
            "derived",
            "status",
        )
        .filter("NOT marked")
        .selectExpr(
            "act_no",
            "age",
            "is_foreign",
            "is_payroll",
            "avl_bal",
            "derived",
            "datediff(table_date, open_date) AS days_open",
            f"status = '{codes.CONTROLLED}' AS controlled",
        )
        .join(_build_posting_features(feeds["ledger"], cutoff), "act_no", "left")
        .join(
            _build_login_features(feeds["channel_log"], status_df, cutoff),
            "act_no",
            "left",
        )
    )


def with_label_and_split(
    features: DataFrame, warning_flags: DataFrame, outcome_date: date
) -> DataFrame:
    """Add ``label`` (whether the account is marked on ``outcome_date``) and ``split`` (a 70/30 train/test split)."""
    status_df = warning_status(warning_flags, DateRange.day(outcome_date))
    labelled_df = with_status(
        features.withColumn("table_date", F.lit(outcome_date)), status_df, "marked"
    )
    return (
        labelled_df.withColumn("split", holdout_split())
        .withColumnRenamed("marked", "label")
        .drop("table_date")
    )


def holdout_split() -> Column:
    return F.expr("IF(right(act_no, 1) IN ('0', '1', '2'), 'test', 'train')")


def _assemble_feature_vectors(accounts: DataFrame) -> DataFrame:
    """Add a ``features`` vector, log-transformed because counts and amounts are heavy-tailed. Nulls and negatives become 0."""
    log_exprs = [
        f"log1p(greatest(double({name}), 0))"
        for name in accounts.columns
        if name not in _NON_FEATURE_COLUMNS
    ]
    return accounts.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(log_exprs)})"))
    )


def train(examples: DataFrame, model_location: Location) -> None:
    """Fit a logistic regression to labelled accounts and save it.

    Fitting requires both classes. Otherwise a constant score is saved: 100 if only positives occur, else 0.
    """
    labels = [label for (label,) in select_distinct(examples, "label").collect()]
    if len(labels) < 2:
        (model_location / _CONSTANT_SCORE).write_text(str(100.0 * any(labels)))
        return
    training_df = _assemble_feature_vectors(examples).selectExpr(
        "features", "double(label) AS label"
    )
    model = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=50, tol=1e-4
    ).fit(training_df)
    model.write().save(model_location.path)


def score(accounts: DataFrame, model_location: Location) -> DataFrame:
    """Add a ``score`` from 0 to 100 using a saved model, rounded so it does not depend on floating-point summation order."""
    if (constant_score_file := model_location / _CONSTANT_SCORE).exists():
        return accounts.withColumn(
            "score", F.lit(float(constant_score_file.read_text()))
        )
    predictions_df = LogisticRegressionModel.load(model_location.path).transform(
        _assemble_feature_vectors(accounts)
    )
    return predictions_df.select(
        *accounts.columns,
        F.round(100 * vector_to_array(F.col("probability"))[1], 3).alias("score"),
    )


def quality(scored_df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per ``split``, counting ties as half.

    Accounts are pre-aggregated by score, so each window partition has at most 100,001 rows regardless of input size.
    """
    score_counts_df = aggregate_by_key(
        scored_df,
        ["split", "score"],
        marked=count_where("label"),
        unmarked=count_where("NOT label"),
    )
    negatives_below = (
        F.sum("unmarked").over(Window.partitionBy("split").orderBy("score"))
        - F.col("unmarked") / 2
    )
    return aggregate_by_key(
        score_counts_df.withColumn("wins", F.col("marked") * negatives_below),
        ["split"],
        marked_count=F.sum("marked"),
        unmarked_count=F.sum("unmarked"),
        auc=F.try_divide(
            F.sum("wins"), F.sum("marked").cast("double") * F.sum("unmarked")
        ),
    )
