"""Delivery specs for each feed: file naming, pieces, record layout, identifiers to encrypt and cleaning steps."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any, Literal, get_args

from pyspark.sql import Column, DataFrame

from ledgerwatch.functions.crypto import IDENTIFIER_COLUMNS

FieldKind = Literal["text", "secret", "date", "money", "number", "flag"]

CleaningStep = Callable[[DataFrame, Column], DataFrame]
"""Takes a feed's valid rows, typed and encrypted, and their batch date. It must preserve ``table_date`` and ``site``."""


@dataclass(frozen=True)
class Field:
    """A field of a record. ``width`` is in bytes and applies only to fixed-width layouts."""

    name: str
    kind: FieldKind = "text"
    width: int = 0

    def __post_init__(self) -> None:
        if self.kind not in get_args(FieldKind):
            raise ValueError(f"The field {self.name} has the unknown kind {self.kind}.")


@dataclass(frozen=True)
class Layout:
    """A record layout: delimited, without header or quoting, or fixed-width if there is no separator."""

    fields: tuple[Field, ...]
    separator: str | None = None

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def secrets(self) -> list[str]:
        return [field.name for field in self.fields if field.kind == "secret"]


@dataclass(frozen=True)
class DeliverySpec:
    """Describes how a feed's files are named, packaged and loaded.

    Attributes:
        monthly: Whether file names contain a month instead of a date. The batch date is then its first day.
        pieces: The labels of the files that make up a batch; empty if a batch is a single file.
        member: The archive member that holds the data. Defaults to the first.
        prefix: The required file name prefix. Other files in the feed's folder are ignored.
        table: The target table that rows are appended to, if its name differs from the feed's.
        constants: (column, value) pairs for target columns that the files omit, such as a list's name.
        cleaning: Steps that are applied in order before the rows are stored.
    """

    feed: str
    extension: str
    layout: Layout
    monthly: bool = False
    pieces: tuple[str, ...] = ()
    member: str | None = None
    prefix: str = ""
    table: str | None = None
    constants: tuple[tuple[str, str], ...] = ()
    cleaning: tuple[CleaningStep, ...] = ()

    @property
    def zipped(self) -> bool:
        return self.extension == ".zip"

    @property
    def target(self) -> str:
        return self.table or self.feed

    def with_secret_identifiers(self) -> DeliverySpec:
        """Return a copy with every account number and customer ID field marked for encryption."""
        fields = (
            replace(field, kind="secret") if field.name in IDENTIFIER_COLUMNS else field
            for field in self.layout.fields
        )
        return replace(self, layout=replace(self.layout, fields=tuple(fields)))


POSTING_LAYOUT = Layout(
    (
        Field("cpu_date", "date", 8),
        Field("txn_time", "text", 6),
        Field("act_no", "secret", 12),
        Field("acct_nbr_ori", "secret", 14),
        Field("func_code", "text", 4),
        Field("dr_flg", "text", 1),
        Field("txn_amt", "money", 14),
        Field("ps_bal", "money", 14),
        Field("cur", "text", 3),
        Field("txn_name", "text", 18),
        Field("bnk_id", "text", 3),
        Field("own_trans_acct", "secret", 16),
    )
)
ACCOUNT_LAYOUT = Layout(
    (
        Field("act_no", "secret"),
        Field("id", "secret"),
        Field("id_dup_no"),
        Field("status_pba_code"),
        Field("pba_int_code"),
        Field("brh_no"),
        Field("avl_bal", "money"),
        Field("open_date", "date"),
        Field("last_tx_date", "date"),
        Field("is_valid_act_flg"),
    ),
    separator="〨",
)
CUSTOMER_LAYOUT = Layout(
    (
        Field("id", "secret"),
        Field("id_dup_no"),
        Field("id_type"),
        Field("birth_date"),
        Field("ocup_code"),
        Field("nation_code"),
        Field("hand_tel"),
        Field("email"),
        Field("adr_fuzzy"),
    ),
    separator="〨",
)
WARNING_LAYOUT = Layout(
    (
        *map(Field, ("act_no", "status_pba_code", "status_ectrl_flg", "warn_mark")),
        Field("warn_date", "date"),
        Field("warn_release_date", "date"),
        Field("is_valid_act_flg"),
    ),
    separator="|",
)

LEDGER = DeliverySpec("ledger", ".zip", POSTING_LAYOUT, member="POSTINGS")
EARLY_LEDGER = DeliverySpec("early_ledger", ".zip", POSTING_LAYOUT)
ACCOUNT_MASTER = DeliverySpec(
    "account_master", ".zip", ACCOUNT_LAYOUT, monthly=True, pieces=tuple("ABCDEFGH")
)
CUSTOMER_MASTER = DeliverySpec(
    "customer_master",
    ".zip",
    CUSTOMER_LAYOUT,
    monthly=True,
    pieces=tuple(str(piece) for piece in range(1, 16)),
)
WARNING_FLAGS = DeliverySpec("warning_flags", ".csv", WARNING_LAYOUT)

DELIVERIES = (LEDGER, EARLY_LEDGER, ACCOUNT_MASTER, CUSTOMER_MASTER, WARNING_FLAGS)


def build_delivery_specs(
    feed_configs: Mapping[str, Mapping[str, Any]],
) -> tuple[DeliverySpec, ...]:
    """Override or extend the default delivery specs by feed name, marking all identifiers for encryption.

    Each config holds ``DeliverySpec`` attributes, with ``fields`` and ``separator`` defining the layout. A field is
    written as ``name[:kind[:width]]``, and a cleaning step as ``module:function``.
    """

    def parse_field(definition: str) -> Field:
        name, *rest = definition.split(":")
        return Field(name, *rest[:1], *map(int, rest[1:]))

    deliveries = {delivery.feed: delivery for delivery in DELIVERIES}
    for feed, config in feed_configs.items():
        kwargs = dict(config)
        if "fields" in kwargs:
            kwargs["layout"] = Layout(
                tuple(map(parse_field, kwargs.pop("fields"))),
                kwargs.pop("separator", None),
            )
        if "pieces" in kwargs:
            kwargs["pieces"] = tuple(kwargs["pieces"])
        kwargs["constants"] = tuple(kwargs.get("constants", {}).items())
        kwargs["cleaning"] = tuple(
            map(pkgutil.resolve_name, kwargs.get("cleaning", ()))
        )
        deliveries[feed] = (
            replace(deliveries[feed], **kwargs)
            if feed in deliveries
            else DeliverySpec(feed, **kwargs)
        )
    return tuple(delivery.with_secret_identifiers() for delivery in deliveries.values())
