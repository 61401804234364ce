"""Reports for tuning the rules and the allow lists."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import codes
from ledgerwatch.functions.money import safe_ratio
from ledgerwatch.functions.text import is_in
from ledgerwatch.operators.aggregates import (
    count_where,
    aggregate_daily_then_total,
    count_distinct_by_key,
    aggregate_by_key,
    sum_where,
)
from ledgerwatch.operators.filters import Band, in_band, filter_by_dates
from ledgerwatch.operators.joins import (
    drop_allowed_ips,
    anti_join,
    with_membership_flag,
)
from ledgerwatch.operators.sets import union_with_source
from ledgerwatch.periods import ALL_DAYS, DateRange
from ledgerwatch.prepare.flows import (
    with_amount_flags,
    classify_flows,
    filter_by_event_date,
)
from ledgerwatch.prepare.logins import RECENT_DAYS, extract_trusted_logins
from ledgerwatch.prepare.warnings import ACCOUNT_DAY_KEYS
from ledgerwatch.rules.same_day import (
    PASS_THROUGH_BANDS,
    pass_through_early,
    compute_pass_through_metrics,
)
from ledgerwatch.rules.withdrawals import SeniorLimits
from ledgerwatch.sources.feeds import get_lookup_entries


def find_near_misses(
    flows: DataFrame, date_range: DateRange, bands: Sequence[Band] = PASS_THROUGH_BANDS
) -> DataFrame:
    """Account-days that are in no pass-through band, but miss one by a single limit.

    Rings learn fixed limits and step just outside them, so a limit that is missed often is due for review.
    """

    def get_failed_conditions(band: Band) -> Column:
        checks = [
            F.when(
                ~in_band({name: bounds}),
                F.expr(f"struct('{name}' AS missed, double({name}) AS value)"),
            )
            for name, bounds in band.items()
        ]
        return F.array_compact(F.array(*checks))

    is_candidate = F.lit(False)
    for band in bands:
        # A near miss fails only one condition, so at least one of any two must hold. This cheap prefilter drops most rows.
        for name in list(band)[:2]:
            is_candidate |= (
                in_band({name: band[name]}) if len(band) > 1 else F.lit(True)
            )
    return (
        compute_pass_through_metrics(flows, date_range)
        .filter(is_candidate)
        .select(
            *ACCOUNT_DAY_KEYS,
            F.array(*map(get_failed_conditions, bands)).alias("by_band"),
        )
        .selectExpr(
            *ACCOUNT_DAY_KEYS, "by_band", "posexplode(by_band) AS (position, failures)"
        )
        .filter(
            "size(failures) = 1 AND forall(by_band, other -> size(other) >= size(failures))"
        )
        .selectExpr(
            *ACCOUNT_DAY_KEYS,
            "position + 1 AS band",
            "failures[0].missed AS missed",
            "failures[0].value AS value",
        )
    )


def evening_alert_outcomes(
    early_net_postings: DataFrame, net_postings: DataFrame, date_range: DateRange
) -> DataFrame:
    """Per evening, how the pass-through alerts compare with what the next morning's full feed shows.

    Suppression hides this from the lists themselves. An unconfirmed alert rested on half a day's postings.
    """
    alerts_by_feed = {
        "evening": pass_through_early(early_net_postings, date_range),
        "morning": pass_through_early(net_postings, date_range.shift(1)).withColumn(
            "table_date", F.col("table_date") - 1
        ),
    }
    outcomes_df = aggregate_by_key(
        union_with_source(alerts_by_feed, "feed"),
        ACCOUNT_DAY_KEYS,
        sent="bool_or(feed = 'evening')",
        due="bool_or(feed = 'morning')",
    )
    return aggregate_by_key(
        outcomes_df,
        ["table_date"],
        confirmed_count=count_where("sent AND due"),
        unconfirmed_count=count_where("sent AND NOT due"),
        morning_only_count=count_where("due AND NOT sent"),
    )


def cash_limit_days(
    net_postings: DataFrame, daily_limit: int = SeniorLimits.daily_cash
) -> DataFrame:
    """Find accounts that reached the daily cash withdrawal limit, with the day count, latest date and peak daily total."""
    withdrawals_df = filter_by_event_date(net_postings, ALL_DAYS).filter(
        F.col("is_debit") & is_in("func_code", codes.CASH)
    )
    account_aggs = {
        "cash_days": "count(*)",
        "limit_days": f"count_if(withdrawn >= {daily_limit})",
        "last_limit_day": f"max(IF(withdrawn >= {daily_limit}, cpu_date, NULL))",
        "busiest_day_total": "max(withdrawn)",
    }
    return aggregate_daily_then_total(
        withdrawals_df,
        ["act_no"],
        "cpu_date",
        {"withdrawn": "sum(amount)"},
        account_aggs,
    ).filter("limit_days > 0")


def allow_list_candidates(
    channel_log: DataFrame,
    status: DataFrame,
    lookup_lists: DataFrame,
    as_of_date: date,
    min_accounts: int = 10,
) -> DataFrame:
    """Find IPs and devices recently used by many accounts and not on an allow list, with their marked-account percentage.

    A low percentage suggests a gateway or kiosk, which only adds noise to the traces. A high one suggests a fraud ring.
    """
    logins_df = extract_trusted_logins(
        filter_by_dates(
            channel_log, DateRange.trailing(as_of_date, RECENT_DAYS), "log_req_date"
        )
    )
    logins_df = with_membership_flag(
        logins_df,
        filter_by_dates(status, DateRange.day(as_of_date)).filter("marked"),
        ["act_no"],
        "marked",
    )

    def find_shared_entities(entity_col: str) -> DataFrame:
        non_empty_df = logins_df.filter(f"{entity_col} <> ''")
        counts_df = count_distinct_by_key(
            non_empty_df,
            [entity_col],
            ["act_no"],
            account_count="true",
            marked_count="marked",
        )
        return counts_df.filter(f"account_count >= {min_accounts}")

    ips_df = drop_allowed_ips(
        find_shared_entities("ip"), get_lookup_entries(lookup_lists, "allow_ip")
    )
    allowed_devices_df = get_lookup_entries(
        lookup_lists, "allow_device", entry="device_id"
    )
    devices_df = anti_join(
        find_shared_entities("device_id"), allowed_devices_df, ["device_id"]
    )
    candidates_by_kind = {
        "ip": ips_df.withColumnRenamed("ip", "entity"),
        "device": devices_df.withColumnRenamed("device_id", "entity"),
    }
    return union_with_source(candidates_by_kind, "kind").withColumn(
        "marked_pct", safe_ratio("marked_count", "account_count", scale=100)
    )


def posting_code_coverage(ledger: DataFrame) -> DataFrame:
    """Aggregate posting counts and amounts by function code, direction and flow class.

    The rules only process listed codes, so a high-volume ``unlisted`` code is an unmonitored channel.
    """
    flow_class_expr = "CASE WHEN is_inflow THEN 'inflow' WHEN is_atm THEN 'atm' WHEN is_outflow THEN 'outflow' ELSE 'unlisted' END"
    return aggregate_by_key(
        with_amount_flags(classify_flows(ledger)),
        ["func_code", "dr_flg", F.expr(flow_class_expr).alias("flow_class")],
        posting_count=F.count("*"),
        large_count=count_where("is_large"),
        round_count=count_where("is_round"),
        amount_total=sum_where("true"),
    )
