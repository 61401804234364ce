"""Baseline behaviour statistics used to tune rule thresholds and allow lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.money import divide_or_zero
from ledgerwatch.operators.aggregates import aggregate_by_key, sum_where
from ledgerwatch.periods import ALL_DAYS
from ledgerwatch.prepare.flows import filter_by_event_date
from ledgerwatch.prepare.logins import extract_trusted_logins


def flow_ratio_features(
    net_postings: DataFrame, short_days: int = 7, long_days: int = 180
) -> DataFrame:
    """Compute short-to-long window ratios of inflows, withdrawals and turnover per account and active day.

    Each rolling sum is the difference of two cumulative sums of daily totals, so cost is independent of window size.
    """
    flow_conditions = {
        "in": "is_inflow",
        "atm": "is_atm",
        "all": "is_credit OR is_debit",
    }
    daily_aggs = {
        f"{flow_type}_day": sum_where(condition)
        for flow_type, condition in flow_conditions.items()
    }
    daily_df = aggregate_by_key(
        filter_by_event_date(net_postings, ALL_DAYS),
        ["act_no", "cpu_date"],
        **daily_aggs,
    )
    account_window = Window.partitionBy("act_no").orderBy(F.unix_date("cpu_date"))

    def cumulative_sum(flow_type: str, lag_days: int) -> Column:
        return F.zeroifnull(
            F.sum(f"{flow_type}_day").over(
                account_window.rangeBetween(Window.unboundedPreceding, -lag_days)
            )
        )

    rolling_sums = [
        (cumulative_sum(flow_type, 0) - cumulative_sum(flow_type, window_days)).alias(
            f"{flow_type}_{window_days}d"
        )
        for flow_type in flow_conditions
        for window_days in (short_days, long_days)
    ]
    ratio_cols = {
        f"{flow_type}_share": divide_or_zero(
            f"{flow_type}_{short_days}d", f"{flow_type}_{long_days}d"
        )
        for flow_type in flow_conditions
    }
    return daily_df.select("act_no", "cpu_date", *rolling_sums).withColumns(ratio_cols)


def entity_fanout(channel_log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Count logins and approximate distinct accounts per IP and device. Gateways and kiosks have high account counts.

    At the default precision, the HyperLogLog sketch takes a few bytes for the many low-cardinality entities
    and at most 16 KB for a gateway, with a standard error under 1%.
    """
    entity_logins_df = extract_trusted_logins(channel_log).selectExpr(
        "act_no", "stack(2, 'ip', ip, 'device', device_id) AS (kind, entity)"
    )
    approx_accounts = F.hll_sketch_estimate(F.hll_sketch_agg("act_no", lg_config_k))
    return aggregate_by_key(
        entity_logins_df.filter("entity <> ''"),
        ["kind", "entity"],
        login_count="count(*)",
        account_estimate=approx_accounts,
    )


def flow_quantiles(
    flows: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Compute approximate monthly percentiles of the daily metrics, with a relative rank error of ``1 / accuracy``.

    Only positive values are included, except for the closing balance.
    """
    measures = ("large_in_total", "atm_total", "out_total", "closing")
    with_month_df = flows.withColumn("load_month", F.trunc("table_date", "month"))
    unpivoted_df = with_month_df.unpivot("load_month", measures, "measure", "value")
    quantiles_df = aggregate_by_key(
        unpivoted_df.filter("value > 0 OR measure = 'closing'"),
        ["load_month", "measure"],
        value_count=F.count("*"),
        estimates=F.percentile_approx(
            "value", [pct / 100 for pct in percentiles], accuracy
        ),
    )
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("pct", "estimate")
    return quantiles_df.select("*", exploded_estimates).select(
        "load_month", "measure", "pct", "value_count", "estimate"
    )
