"""Learn threshold bands for the cash-out rules from account-days that shortly preceded a warning.

Each decision tree leaf is a conjunction of feature ranges, so it maps directly to a rule band.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.analytics.cases import CONFIRMATION_DAYS, with_warning_lead
from ledgerwatch.analytics.fraud_model import holdout_split
from ledgerwatch.functions.money import safe_ratio
from ledgerwatch.operators.aggregates import (
    count_where,
    collect_distinct_dates,
    aggregate_by_key,
)
from ledgerwatch.operators.filters import Band, in_band
from ledgerwatch.periods import DateRange, add_days
from ledgerwatch.prepare.warnings import extract_warning_events
from ledgerwatch.rules.same_day import compute_pass_through_metrics

FEATURE_COLUMNS = (
    "large_in_count",
    "large_in_total",
    "atm_count",
    "atm_total",
    "out_total",
    "out_ratio",
    "closing",
)
MIN_LIFT = 2.0

_REQUIRED_COUNT_FEATURES = ("large_in_count", "atm_count")
_TREE_LINE_PATTERN = r"^( +)(?:Predict|(?:If|Else) \(feature (\d+) (<=|>) (\S+)\))"
_BOUNDS_SCHEMA = ", ".join(
    f"{name}_{bound}: double" for name in FEATURE_COLUMNS for bound in ("min", "max")
)
_REPORT_SCHEMA = f"band: int, {_BOUNDS_SCHEMA}, train_days: bigint, train_warned: bigint, test_days: bigint, test_warned: bigint"


def build_cashout_examples(flows: DataFrame, warning_flags: DataFrame) -> DataFrame:
    """Build labelled examples from account-days with a large inflow and a withdrawal, split into train/test by account.

    ``warned`` is true if a warning followed. Days too close to the latest warning batch are excluded because
    their label is not yet known.
    """
    label_cutoff = add_days(
        max(collect_distinct_dates(warning_flags), default=date.min), -CONFIRMATION_DAYS
    )
    metrics_df = compute_pass_through_metrics(
        flows.filter("large_in_count > 0 AND atm_count > 0"),
        DateRange(date.min, label_cutoff),
    )
    labelled_df = with_warning_lead(metrics_df, extract_warning_events(warning_flags))
    return labelled_df.select(
        *FEATURE_COLUMNS,
        F.expr("lead_days IS NOT NULL AS warned"),
        holdout_split().alias("split"),
    )


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 2.5) -> Column:
    """Return the lower bound of the Wilson score interval, which keeps small samples from qualifying by chance."""
    sqrt_term = F.sqrt(
        F.try_divide(successes, trials) * (trials - successes) + z * z / 4
    )
    return (successes + z * z / 2 - z * sqrt_term) / (trials + z * z)


def _extract_leaf_bands(tree: DecisionTreeRegressionModel) -> list[Band]:
    """Return the feature bounds along each root-to-leaf path, ordered by leaf index."""
    leaves, path = [], []
    for indent, feature_index, op, threshold in re.findall(
        _TREE_LINE_PATTERN, tree.toDebugString, re.MULTILINE
    ):
        path = [node for node in path if node[0] < len(indent)]
        if feature_index:
            path.append(
                (len(indent), FEATURE_COLUMNS[int(feature_index)], op, float(threshold))
            )
            continue
        bounds = {(name, op): threshold for _, name, op, threshold in path}
        leaves.append(
            {
                name: (bounds.get((name, ">")), bounds.get((name, "<=")))
                for name in FEATURE_COLUMNS
            }
        )
    return [
        {
            **leaf,
            **{
                name: (leaf[name][0] or 1, leaf[name][1])
                for name in _REQUIRED_COUNT_FEATURES
            },
        }
        for leaf in leaves
    ]


def learn_bands(
    examples: DataFrame,
    max_depth: int = 5,
    min_leaf_size: int = 5,
    min_lift: float = MIN_LIFT,
) -> list[Band]:
    """Fit a decision tree and return the leaves whose lower confidence bound on lift reaches ``min_lift``, best first.

    If no leaf qualifies, only the best one is returned, and ``evaluate_bands`` reports the shortfall. The result
    can be passed to the rules as ``bands``. Only per-leaf totals (at most ``2 ** max_depth`` rows) are collected.
    """
    if examples.filter("warned").isEmpty():
        return []
    training_df = examples.withColumns(
        {
            "features": array_to_vector(
                F.array(*FEATURE_COLUMNS).cast("array<double>")
            ),
            "label": F.col("warned").cast("double"),
        }
    )
    regressor = DecisionTreeRegressor(
        maxDepth=max_depth, maxBins=64, minInstancesPerNode=min_leaf_size, seed=0
    )
    tree = regressor.setLeafCol("leaf").fit(training_df)
    leaf_stats = aggregate_by_key(
        tree.transform(training_df),
        ["leaf"],
        days=F.count("*"),
        hits=count_where("warned"),
    )
    leaf_stats = leaf_stats.withColumn(
        "rate", _wilson_lower_bound(F.col("hits"), F.col("days"))
    ).collect()

    min_rate = (
        min_lift
        * sum(row.hits for row in leaf_stats)
        / sum(row.days for row in leaf_stats)
    )
    best_leaf, *other_leaves = sorted(leaf_stats, key=lambda row: (-row.rate, row.leaf))
    bands = _extract_leaf_bands(tree)
    return [
        bands[int(row.leaf)]
        for row in (best_leaf, *(row for row in other_leaves if row.rate >= min_rate))
    ]


def evaluate_bands(
    examples: DataFrame, bands: list[Band], min_lift: float = MIN_LIFT
) -> DataFrame:
    """Return one row per band with its bounds (null if unbounded), matched account-day counts and holdout metrics.

    ``meets_bar`` is true if the lower confidence bound on training lift reaches ``min_lift``. Bands that fall
    short should not be treated as recommendations.
    """
    band_structs = []
    for band_number, band in enumerate(bands, start=1):
        bound_cols = [
            F.lit(bound)
            for name in FEATURE_COLUMNS
            for bound in band.get(name, (None, None))
        ]
        match_counts = [
            count_where(in_band(band) & F.expr(f"split = '{split}' AND {condition}"))
            for split in ("train", "test")
            for condition in ("true", "warned")
        ]
        band_structs.append(
            F.struct(F.lit(band_number), *bound_cols, *match_counts).cast(
                f"struct<{_REPORT_SCHEMA}>"
            )
        )
    totals_df = aggregate_by_key(
        examples,
        [],
        bands=F.array(*band_structs).cast(f"array<struct<{_REPORT_SCHEMA}>>"),
        all_days=count_where("split = 'test'"),
        all_warned=count_where("split = 'test' AND warned"),
        train_rate="avg(IF(split = 'train', int(warned), NULL))",
    )
    metric_cols = {
        "test_precision_pct": safe_ratio("test_warned", "test_days", scale=100),
        "test_recall_pct": safe_ratio("test_warned", "all_warned", scale=100),
        "test_base_rate_pct": safe_ratio("all_warned", "all_days", scale=100),
        "meets_bar": _wilson_lower_bound(F.col("train_warned"), F.col("train_days"))
        >= min_lift * F.col("train_rate"),
    }
    report_df = totals_df.selectExpr(
        "inline(bands)", "all_days", "all_warned", "train_rate"
    ).withColumns(metric_cols)
    return report_df.drop("all_days", "all_warned", "train_rate")
