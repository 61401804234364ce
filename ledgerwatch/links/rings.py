"""Ring detection: connected components of accounts linked by shared devices, phones and emails."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.aggregates import count_where, aggregate_by_key
from ledgerwatch.operators.filters import drop_missing_keys, filter_by_dates
from ledgerwatch.operators.graphs import connected_components, build_star_edges
from ledgerwatch.operators.joins import anti_join, join_lookup
from ledgerwatch.periods import DateRange
from ledgerwatch.prepare.logins import RECENT_DAYS, extract_trusted_logins
from ledgerwatch.prepare.warnings import with_status
from ledgerwatch.sources.feeds import get_lookup_entries
from ledgerwatch.storage import materialize


def account_rings(
    channel_log: DataFrame,
    contacts: DataFrame,
    lookup_lists: DataFrame,
    status: DataFrame,
    day: date,
) -> DataFrame:
    """Return each account in a ring of two or more, with the ring's id (lowest account), size and marked count."""
    logins = extract_trusted_logins(
        filter_by_dates(
            channel_log, DateRange.trailing(day, RECENT_DAYS), "log_req_date"
        )
    )
    allowed_devices = get_lookup_entries(
        lookup_lists, "allow_device", entry="device_id"
    )
    device_logins = anti_join(
        drop_missing_keys(logins, "device_id"), allowed_devices, ["device_id"]
    )
    identifiers = device_logins.selectExpr(
        "act_no AS node", "'device' AS kind", "device_id AS value"
    ).unionByName(
        contacts.selectExpr(
            "act_no AS node",
            "stack(2, 'phone', phone, 'email', email) AS (kind, value)",
        )
    )
    components = connected_components(build_star_edges(identifiers, ["kind", "value"]))
    members = components.select(
        F.lit(day).alias("table_date"), F.col("node").alias("act_no"), "component"
    )
    members = materialize(
        with_status(members, filter_by_dates(status, DateRange.day(day)), "marked"),
        "rings",
    )
    rings = aggregate_by_key(
        members,
        ["component"],
        ring_id=F.min("act_no"),
        ring_size=F.count("*"),
        marked_count=count_where("marked"),
    )
    return join_lookup(members, rings, ["component"]).select(
        "act_no", "ring_id", "ring_size", "marked_count", "marked"
    )
