"""Join operators. All are equi-joins, none forces a broadcast, and a skewed key in ``df`` can always be split."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.aggregates import (
    Expression,
    count_distinct_by_key,
    select_distinct,
    aggregate_by_key,
)
from ledgerwatch.operators.filters import drop_missing_keys

_MAX_PLAN_PARTITIONS = 1 << 30


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution (AQE) splits the skewed
    key, but only if both sides come directly from a shuffle, which a lookup just aggregated by that key would not.
    The ``coalesce`` merges no partitions; it only discards the lookup's known partitioning.
    """
    return df.join(
        lookup.coalesce(_MAX_PLAN_PARTITIONS),
        on if isinstance(on, Column) else list(on),
        how,
    )


def semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose keys occur in ``lookup``. Duplicate lookup keys do not add rows."""
    return join_lookup(df, select_distinct(lookup, *keys), keys, "left_semi")


def anti_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return rows whose keys do not occur in ``lookup``. Null keys match only if ``nulls_match`` is set."""
    lookup_keys = lookup.selectExpr(*(f"{key} AS _{key}" for key in keys)).distinct()
    equality_op = "<=>" if nulls_match else "="
    return join_lookup(
        df,
        lookup_keys,
        F.expr(" AND ".join(f"{key} {equality_op} _{key}" for key in keys)),
        "left_anti",
    )


def with_membership_flag(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's keys occur in ``lookup``."""
    flagged_keys = select_distinct(lookup, *keys).withColumn(name, F.lit(True))
    return join_lookup(df, flagged_keys, keys, "left").fillna({name: False})


def enrich(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Add columns from a lookup table with one row per key. Unmatched rows get nulls."""
    return join_lookup(df, lookup.select(*keys, *columns), keys, "left")


def with_group_flag(
    df: DataFrame, keys: Sequence[str], condition: Expression, name: str
) -> DataFrame:
    """Flag all rows of groups where any row meets ``condition``. A window would send a whole group to one task."""
    return with_membership_flag(df, df.filter(condition), keys, name)


def with_group_distinct_count(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the group's distinct count of ``column`` to every row. Rows with a null key get 0."""
    counts = count_distinct_by_key(
        df, keys, [column], **{name: f"{column} IS NOT NULL"}
    )
    return join_lookup(df, counts, keys, "left").fillna({name: 0})


def match_watchlist(
    df: DataFrame, watchlist: DataFrame, keys: Sequence[str], salts: int = 64
) -> DataFrame:
    """Return one row per input row and matching watchlist entry, for reports that must list every entry.

    A hot key can produce far more output than input, which AQE cannot predict. The rows are therefore salted,
    and each entry is replicated only for the salts assigned to its key's rows. Duplicate rows are salted
    round-robin, because a hash would give them all the same salt and a random salt is not stable across retries.
    """
    input_columns = df.columns
    salted_keys = [*keys, "_salt"]
    num_partitions = max(salts, df.sparkSession.sparkContext.defaultParallelism)
    salted_df = (
        aggregate_by_key(df, input_columns, _copies="count(*)")
        .selectExpr("*", f"explode(sequence(0, least(_copies, {salts}) - 1)) AS _turn")
        .withColumn(
            "_salt",
            (F.pmod(F.xxhash64(*input_columns), F.lit(salts)) + F.col("_turn")) % salts,
        )
        .repartition(num_partitions, *salted_keys)
        .selectExpr(
            *input_columns,
            "_salt",
            f"explode(sequence(_turn, _copies - 1, {salts})) AS _copy",
        )
    )
    # Repartition both sides, since Spark may broadcast either one.
    salted_watchlist = join_lookup(
        watchlist, select_distinct(salted_df, *salted_keys), keys
    ).repartition(num_partitions, *salted_keys)
    return salted_df.join(salted_watchlist, salted_keys).drop("_salt", "_copy")


def coalesce_updates(
    base: DataFrame,
    updates: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Overwrite ``base`` with non-null values from ``updates``, each unique per key. Later updates take precedence.

    With ``how="full"``, keys that appear only in an update are inserted.
    """
    for update in updates:
        value_columns = [column for column in update.columns if column not in keys]
        renamed_update = update.withColumnsRenamed(
            {column: f"_{column}" for column in value_columns}
        )
        coalesced_columns = {
            column: F.coalesce(f"_{column}", column) for column in value_columns
        }
        base = (
            base.join(renamed_update, list(keys), how)
            .withColumns(coalesced_columns)
            .select(*base.columns)
        )
    return base


def _valid_on_predicate(date_expr: str) -> str:
    return f"valid_from <= {date_expr} AND (valid_to IS NULL OR {date_expr} < valid_to)"


def filter_as_of(versions: DataFrame, as_of_date: date) -> DataFrame:
    """Return versions valid on a date. ``valid_from`` is inclusive; ``valid_to`` is exclusive, or null if open."""
    return versions.filter(_valid_on_predicate(f"DATE'{as_of_date}'"))


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    on: str = "table_date",
    how: str = "inner",
) -> DataFrame:
    """Point-in-time join each row to the version of its key that is valid on the row's date."""
    condition = F.expr(f"{key} = _key AND {_valid_on_predicate(on)}")
    joined = join_lookup(df, versions.withColumnRenamed(key, "_key"), condition, how)
    return joined.drop("_key", "valid_from", "valid_to")


def join_lookback(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    event_date_column: str,
    lookback_days: int,
    *,
    keep_all: bool = False,
) -> DataFrame:
    """Join anchors, unique per key and ``table_date``, to their key's events in the lookback window ending that day.

    An event matches at most one anchor per day. With ``keep_all``, anchors without events are retained.
    """
    condition = F.expr(
        f"{key} = _key AND {event_date_column} BETWEEN table_date - {lookback_days} AND table_date"
    )
    joined = join_lookup(
        events.withColumnRenamed(key, "_key"),
        anchors,
        condition,
        "right" if keep_all else "inner",
    )
    return joined.drop("_key")


def find_shared_entity_events(
    events: DataFrame,
    seed_events: DataFrame,
    entity_column: str,
    time_columns: Sequence[str],
) -> DataFrame:
    """Return events that share a non-missing entity and time with a seed event, including the seeds' own events.

    A semi join avoids generating user pairs, no matter how many users share one gateway.
    """
    return semi_join(
        drop_missing_keys(events, entity_column),
        seed_events,
        [entity_column, *time_columns],
    )


def drop_allowed_ips(df: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Drop rows whose ``ip`` equals an allowlist ``entry``, or starts with one followed by a dot.

    Each address is exploded into its dotted prefixes, which turns the prefix match into an equi-join.
    """
    prefixes = (
        select_distinct(df.filter("ip <> ''"), "ip")
        .selectExpr("ip", "split(ip, '[.]') AS parts")
        .selectExpr(
            "ip",
            "explode(transform(parts, (part, i) -> array_join(slice(parts, 1, i + 1), '.'))) AS entry",
        )
    )
    return anti_join(
        df, semi_join(prefixes, allowlist.filter("entry <> ''"), ["entry"]), ["ip"]
    )
