"""Tests that compare sketch estimates with exact results and evaluate trained models on held-out accounts."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq

from ledgerwatch.analytics import bands, fraud_model, queries
from ledgerwatch.operators.filters import filter_by_bands
from ledgerwatch.specs import get_specification_sql
from tests.support import (
    account,
    count_rows_by_value,
    day,
    collect_sorted_rows,
    run_sql,
    warning,
)

CUTOFF = date(2026, 1, 20)


def compute_auc(labeled_scores):
    negative_scores = sorted(score for score, label in labeled_scores if not label)
    pairwise_wins = [
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score)) / 2
        for score, label in labeled_scores
        if label
    ]
    return sum(pairwise_wins) / len(pairwise_wins) / len(negative_scores)


def test_fanout_estimates_are_within_tolerance_and_login_counts_are_exact(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    exact_counts = run_sql(
        data_dir,
        f"""SELECT kind, entity, count(*), count(DISTINCT act_no)
            FROM (SELECT *, unnest(['ip', 'device']) AS kind, unnest([ip, device_id]) AS entity
                  FROM ({get_specification_sql("logins")}))
            WHERE trusted AND act_no <> '' AND entity <> '' GROUP BY ALL""",
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(queries.approx_entity_fanout(spark, data_dir)),
        collect_sorted_rows(exact_counts),
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3] >= 1 and abs(approx_row[3] - exact_row[3]) <= max(
            1, 0.05 * exact_row[3]
        )


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    values = defaultdict(list)
    for row in run_sql(
        data_dir, get_specification_sql("account_day_flows")
    ).to_pylist():
        for measure in ("large_in_total", "atm_total", "out_total", "closing"):
            if row[measure] > 0 or measure == "closing":
                values[row["table_date"].replace(day=1), measure].append(row[measure])

    estimates = collect_sorted_rows(queries.approx_flow_quantiles(spark, data_dir))
    assert len(estimates) == 6 * len(values)
    for month, measure, pct, value_count, estimate in estimates:
        sorted_values = sorted(values[month, measure])
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        target_rank = len(sorted_values) * pct / 100
        tolerance = 0.002 * len(sorted_values) + 1
        assert (
            value_count == len(sorted_values)
            and min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_fraud_model_meets_auc_threshold_on_held_out_accounts(spark, data_root):
    scored_df = queries.account_fraud_model(spark, str(data_root / "sf0.1"))
    held_out_rows = collect_sorted_rows(
        scored_df.filter("split = 'test'"), "score", "label"
    )
    assert all(0 <= score <= 100 for score, _ in held_out_rows)
    assert compute_auc(held_out_rows) >= 0.75
    assert (
        abs(
            fraud_model.quality(scored_df).filter("split = 'test'").first().auc
            - compute_auc(held_out_rows)
        )
        < 1e-9
    )


def test_scores_have_no_leakage_from_held_out_labels_or_future_rows(
    spark, sample_dir, feeds_of
):
    def read_feed_rows(feed):
        return pq.read_table(f"{sample_dir}/{feed}.parquet").to_pylist()

    before = queries.account_fraud_model(spark, sample_dir).toArrow()
    held_out_labels = {
        act_no: label
        for act_no, split, label in count_rows_by_value(
            before, "act_no", "split", "label"
        )
        if split == "test"
    }
    flags = [
        row
        for row in read_feed_rows("warning_flags")
        if row["table_date"] != day()
        or (row["act_no"] or "").strip() not in held_out_labels
    ]
    flags += [warning(act_no) for act_no, label in held_out_labels.items() if not label]
    feature_feeds = ("ledger", "channel_log", "account_master", "customer_master")
    modified_feeds = feeds_of(
        warning_flags=flags,
        **{
            feed: [row for row in read_feed_rows(feed) if row["table_date"] <= CUTOFF]
            for feed in feature_feeds
        },
    )

    after = queries.account_fraud_model(spark, modified_feeds.folder).toArrow()
    assert (
        count_rows_by_value(after, "act_no", "label")
        - count_rows_by_value(before, "act_no", "label")
    ).total() == len(held_out_labels)
    assert count_rows_by_value(after, "act_no", "score") == count_rows_by_value(
        before, "act_no", "score"
    )


def test_inactive_accounts_are_scored_without_positive_labels(spark, feeds_of):
    accounts = [
        account(act_no, None, date(2026, 1, 1)) for act_no in ("10", "17", "18", "")
    ]
    feeds = feeds_of(
        account_master=accounts, warning_flags=[{**warning("18"), "table_date": CUTOFF}]
    )
    scored_rows = collect_sorted_rows(queries.account_fraud_model(spark, feeds.folder))
    assert [row[:3] for row in scored_rows] == [
        ("10", "test", False),
        ("17", "train", False),
    ]
    assert all(0 <= row[3] <= 100 for row in scored_rows)


def test_synthetic_band_is_learned_in_rule_compatible_format(spark):
    rng, rows = random.Random(7), []
    for _ in range(6000):
        features = {name: float(rng.randrange(100)) for name in bands.FEATURE_COLUMNS}
        in_band = 40 <= features["atm_total"] <= 60 and features["closing"] < 30
        rows.append(
            {
                **features,
                "warned": in_band or rng.random() < 0.002,
                "split": rng.choice(["train", "test"]),
            }
        )
    examples_df = spark.createDataFrame(rows)
    learned_bands = bands.learn_bands(examples_df.filter("split = 'train'"))

    match_counts = count_rows_by_value(
        filter_by_bands(examples_df.filter("split = 'test'"), learned_bands[:1]),
        "warned",
    )
    best_band = (
        bands.evaluate_bands(examples_df, learned_bands).filter("band = 1").first()
    )
    assert (best_band.test_warned, best_band.test_days) == (
        match_counts[True,],
        match_counts.total(),
    )
    assert best_band.test_precision_pct >= 90 and best_band.test_recall_pct >= 85


def test_bands_learned_from_sample_beat_base_rate_on_held_out_accounts(
    spark, data_root
):
    report = queries.learned_cashout_bands(spark, str(data_root / "sf0.1")).collect()
    precision_pct = (
        100
        * sum(band.test_warned for band in report)
        / sum(band.test_days for band in report)
    )
    assert precision_pct >= 2 * report[0].test_base_rate_pct


def test_empty_history_returns_no_bands(spark, feeds_of):
    assert queries.learned_cashout_bands(spark, feeds_of().folder).isEmpty()
