"""Derived identifier attributes (*traits*) that models need beyond equality: format, branch and sort order.

Traits cannot be derived from ciphertext, so they are computed at load time and stored as extra columns. A model
requests a trait by name and gets the stored column or, for plaintext data, the same value computed on the fly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.crypto import get_encrypted_columns
from ledgerwatch.functions.identity import (
    ACCOUNT_FORMAT,
    CUSTOMER_ID_FORMAT,
    branch_prefix,
)
from ledgerwatch.functions.text import matches

_TRAIT_DEFINITIONS: dict[str, tuple[str, Callable[[str], Column]]] = {
    "counterparty_branch": (
        "own_trans_acct",
        lambda name: F.when(matches(name, ACCOUNT_FORMAT), branch_prefix(name)),
    ),
    "id_well_formed": ("id", lambda name: matches(name, CUSTOMER_ID_FORMAT)),
    "act_full_length": ("act_no", lambda name: F.length(name) == 12),
}

ACCOUNT_ORDER = "act_order"
TRAITS = (*_TRAIT_DEFINITIONS, ACCOUNT_ORDER)


def _require_plaintext(df: DataFrame, id_column: str, name: str) -> None:
    if id_column in get_encrypted_columns(df):
        raise ValueError(f"{id_column} was encrypted without its trait {name}.")


def get_trait(df: DataFrame, name: str) -> Column:
    """Return the stored or computed trait. ``counterparty_branch`` is null unless the account is well-formed."""
    if name in df.columns:
        return F.col(name)
    id_column, compute_trait = _TRAIT_DEFINITIONS[name]
    _require_plaintext(df, id_column, name)
    return compute_trait(id_column)


def get_stored_trait_columns(df: DataFrame, name: str) -> list[str]:
    """Return ``[name]`` if the trait is stored in ``df``, else ``[]``, for steps that must pass it downstream."""
    return [name] if name in df.columns else []


def account_order_sql(df: DataFrame) -> str:
    """Return the SQL sort columns, ending with ``act_no``, that reproduce plaintext account number order."""
    if not get_stored_trait_columns(df, ACCOUNT_ORDER):
        _require_plaintext(df, "act_no", ACCOUNT_ORDER)
    return ", ".join([*get_stored_trait_columns(df, ACCOUNT_ORDER), "act_no"])


def with_account_order(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Add a sort key of each account's branch and its rank within that branch and ``partition_columns``.

    Only rows that get compared are ranked together, because a global rank would nearly reveal the account number.
    Partitioning by branch also reduces skew in large groups.
    """
    branch = branch_prefix("act_no")
    rank = F.dense_rank().over(
        Window.partitionBy(*partition_columns, branch).orderBy("act_no")
    )
    return df.withColumn(
        ACCOUNT_ORDER, F.struct(branch.alias("branch"), rank.alias("rank"))
    )
