"""Order-dependent operators. Window sizes are bounded by the time span, regardless of how many rows a key has."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.storage import materialize

ID_BLOCK_SIZE = 1 << 16


def _over_clause(partition_by: Sequence[str], order_by: str | None = None) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_by)}{f' ORDER BY {order_by}' if order_by else ''})"


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    id_block_size: int = ID_BLOCK_SIZE,
) -> DataFrame:
    """Add a ``next`` struct with ``columns`` from the key's following row, ordered by ``ts`` and ``seq_id``."""
    return _with_adjacent_row(df, keys, columns, "next", 1, id_block_size)


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    id_block_size: int = ID_BLOCK_SIZE,
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, ordered by ``ts`` and ``seq_id``."""
    return _with_adjacent_row(df, keys, columns, "previous", -1, id_block_size)


def _with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name: str,
    offset: int,
    id_block_size: int,
) -> DataFrame:
    """Add the adjacent row using one window per key, slicing only hot keys with over about ``id_block_size`` rows.

    Hot keys are detected from a small sample of ids. The sample affects the execution path but never the result.
    """
    lead_expr = f"lead(struct({', '.join(columns)}), {offset})"
    sample_stride = max(id_block_size // 64, 1)
    key_hash = f"xxhash64({', '.join(keys)})"
    sample_counts = (
        df.filter(f"pmod(xxhash64(seq_id), {sample_stride}) = 0")
        .groupBy(F.expr(key_hash).alias("_busy"))
        .count()
    )
    hot_keys = materialize(
        sample_counts.filter(f"count * {sample_stride} > {id_block_size}").select(
            "_busy"
        ),
        "busy_keys",
    )
    window_expr = f"{lead_expr} {_over_clause(keys, 'ts, seq_id')} AS {name}"
    if hot_keys.isEmpty():
        return df.selectExpr("*", window_expr)
    regular_df, skewed_df = (
        df.join(hot_keys, F.expr(f"{key_hash} = _busy"), how)
        for how in ("left_anti", "left_semi")
    )
    return regular_df.selectExpr("*", window_expr).union(
        _with_adjacent_row_sliced(skewed_df, keys, lead_expr, name, id_block_size)
    )


def _with_adjacent_row_sliced(
    df: DataFrame, keys: Sequence[str], lead_expr: str, name: str, id_block_size: int
) -> DataFrame:
    """Find adjacent rows over progressively wider windows: an id block within one second, the second, the whole key.

    Only the first and last row of a slice can have a neighbour outside it, so only those two enter the wider window;
    the others are partitioned by their own id. The widest window therefore has at most two rows per second.
    """
    input_columns = df.columns
    df = df.selectExpr("*", f"NULL AS {name}", "NULL AS _parked")
    for slice_keys in (
        ["ts", f"seq_id DIV {id_block_size}"],
        ["ts", "_parked"],
        ["_parked"],
    ):
        window = _over_clause([*keys, *slice_keys], "ts, seq_id")
        is_interior = (
            f"lag(seq_id) {window} IS NOT NULL AND lead(seq_id) {window} IS NOT NULL"
        )
        df = df.selectExpr(
            *input_columns,
            f"coalesce({name}, {lead_expr} {window}) AS {name}",
            f"coalesce(_parked, IF({is_interior}, seq_id, NULL)) AS _parked",
        )
    return df.drop("_parked")


def match_nearest_prior(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    match_columns: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """As-of join each probe to the candidate with the same key and the latest ``ts`` at or before its own.

    Ties are broken by the number of equal ``match_columns`` (nulls never match), then by the highest
    ``seq_id``. The result has one row per distinct matched ``keys``, ``ts`` and ``match_columns``, with a
    ``match`` struct containing ``agreement`` and the candidate's ``seq_id``, ``ts`` and ``carry`` columns.

    No probe-candidate pairs are generated. Both inputs are aggregated to one row per second and combination of
    ``match_columns``, and a running maximum finds the matching second. If it has several candidates, the highest
    matching ``seq_id`` is shortlisted for each subset of the columns; the best match is always on that shortlist.
    """
    group_keys = [*keys, "ts", *match_columns]
    combined = probes.selectExpr(*group_keys, "true AS _probe").unionByName(
        candidates.selectExpr(*group_keys, "seq_id", *carry), allowMissingColumns=True
    )
    aggregated = aggregate_by_key(
        combined.dropna(subset=[*keys, "ts"]),
        group_keys,
        _probe="bool_or(_probe)",
        seq_id="max(seq_id)",
        **{column: f"max_by({column}, seq_id)" for column in carry},
    )

    window_keys = [*keys, "_second"]
    exploded = (
        aggregated.selectExpr(
            "*",
            f"max(IF(seq_id IS NULL, NULL, ts)) {_over_clause(keys, 'ts')} AS _second",
        )
        .selectExpr(
            "*",
            f"count(seq_id) {_over_clause(window_keys)} AS _rivals",
            f"bool_or(_probe) {_over_clause(window_keys)} AS _wanted",
        )
        .filter("_wanted AND _rivals > 0")
        .selectExpr(
            "*",
            f"explode(sequence(0, IF(_rivals > 1, {2 ** len(match_columns) - 1}, 0))) AS _subset",
        )
    )

    subset_values = [
        f"IF(bit_get(_subset, {bit}) = 1, {column}, NULL)"
        for bit, column in enumerate(match_columns)
    ]
    output_columns = ["seq_id", "ts", *carry]
    top_candidate_expr = f"max(IF(seq_id IS NULL, NULL, struct({', '.join([*output_columns, *match_columns])})))"
    shortlisted = exploded.selectExpr(
        "*",
        f"{top_candidate_expr} {_over_clause([*window_keys, '_subset', *subset_values])} AS _nominee",
    )
    agreement_expr = " + ".join(
        ["0", *(f"IF({column} = _nominee.{column}, 1, 0)" for column in match_columns)]
    )
    match_fields = ", ".join(
        [
            f"{agreement_expr} AS agreement",
            *(f"_nominee.{column}" for column in output_columns),
        ]
    )
    return aggregate_by_key(
        shortlisted.filter("_probe AND _nominee IS NOT NULL"),
        group_keys,
        match=f"max(struct({match_fields}))",
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number in a total order, without moving all rows to a single partition.

    Rows are numbered within range partitions, then offset by the row counts of the preceding partitions.
    The partitioned data is materialized first, because the range boundaries are determined by sampling.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return partitioned.withColumn(
        output_column, partition_offset + local_row_number
    ).drop("_range")
