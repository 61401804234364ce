"""Account holder attributes and customer segments used by the rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch import codes
from ledgerwatch.functions.identity import derive_age
from ledgerwatch.functions.text import flag, is_in
from ledgerwatch.functions.traits import get_stored_trait_columns
from ledgerwatch.operators.filters import drop_missing_keys
from ledgerwatch.operators.joins import filter_as_of, join_as_of, join_lookup, semi_join
from ledgerwatch.periods import DateRange
from ledgerwatch.prepare.masters import (
    account_master_feed,
    customer_master_feed,
    get_period_starts,
    with_validity_period,
)
from ledgerwatch.prepare.warnings import with_status


def with_customer_segments(holders: DataFrame) -> DataFrame:
    """Add ``is_foreign``, ``is_domestic`` and ``is_payroll``. The first two may both be true or both be false."""
    is_foreign_national = (
        f"upper(coalesce(nation_code, '')) NOT IN ('', '{codes.DOMESTIC_COUNTRY_CODE}')"
    )
    return holders.withColumns(
        {
            "is_foreign": flag(
                f"ocup_code = '{codes.MIGRANT_WORKER}' OR ocup_code = '{codes.STUDENT}' AND {is_foreign_national}"
            ),
            "is_domestic": flag(
                f"id_type IS NULL OR id_type = '1' AND NOT {is_foreign_national}"
            ),
            "is_payroll": flag(is_in("pba_int_code", codes.PAYROLL_PLANS)),
        }
    )


def account_holders(
    account_master: DataFrame, customer_master: DataFrame, days: DateRange
) -> DataFrame:
    """Return accounts that have a customer ID, with holder attributes and segments, for the periods covering ``days``.

    The grain is one row per account and validity period rather than per run date, which keeps long ranges small.
    """
    accounts = account_master_feed(account_master)
    customers = customer_master_feed(customer_master)
    period_starts = get_period_starts(days, accounts, customers)
    columns = (
        "id",
        "id_dup_no",
        "brh_no",
        "pba_int_code",
        *get_stored_trait_columns(account_master, "id_well_formed"),
    )
    account_snapshots = drop_missing_keys(accounts.at(period_starts, *columns), "id")
    customer_snapshots = customers.at(
        period_starts,
        "id_type",
        "birth_date",
        "ocup_code",
        "nation_code",
        "hand_tel",
        "email",
    )
    holders = join_lookup(
        account_snapshots, customer_snapshots, ["table_date", *customers.keys], "left"
    )
    return with_validity_period(with_customer_segments(holders), period_starts)


def migrant_accounts(
    account_master: DataFrame, customer_master: DataFrame, days: DateRange
) -> DataFrame:
    """Return accounts, per validity period, whose ``id`` matches a migrant worker, ignoring ``id_dup_no``."""
    accounts = account_master_feed(account_master)
    customers = customer_master_feed(customer_master)
    period_starts = get_period_starts(days, accounts, customers)
    migrants = customers.at(period_starts, "ocup_code").filter(
        F.col("ocup_code") == codes.MIGRANT_WORKER
    )
    matched_accounts = semi_join(
        drop_missing_keys(accounts.at(period_starts, "id"), "id"),
        migrants,
        ["table_date", "id"],
    )
    return with_validity_period(matched_accounts.drop("id"), period_starts)


def with_ages(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "age": derive_age("birth_date", "table_date"),
            "exact_age": derive_age("birth_date", "table_date", exact=True),
        }
    )


def with_holder(df: DataFrame, holders: DataFrame, how: str = "inner") -> DataFrame:
    """Add the account holder's attributes and age as of each row's run date."""
    return with_ages(join_as_of(df, holders, "act_no", how=how))


def build_account_profile(
    holders: DataFrame, status: DataFrame, day: date
) -> DataFrame:
    """Return each account in ``holders`` as of ``day``, with its status and its holder's age and segments."""
    current_holders = with_ages(
        filter_as_of(holders, day).withColumn("table_date", F.lit(day))
    )
    holder_columns = (
        "ocup_code",
        "nation_code",
        "age",
        "exact_age",
        "is_foreign",
        "is_domestic",
    )
    enriched = with_status(current_holders, status, "status")
    return enriched.select(
        "act_no", "id", "id_dup_no", "brh_no", *holder_columns, "is_payroll", "status"
    )
