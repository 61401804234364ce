"""Parse lines of bytes into validated, typed fields.

The steps operate on two columns, so that lines with different layouts can share a DataFrame: ``line`` holds
the raw bytes, and ``fields`` the array of strings parsed from them.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.clock import parse_compact_date
from ledgerwatch.functions.text import quoted
from ledgerwatch.sources.layouts import Field, Layout
from ledgerwatch.sources.schemas import MONEY_TYPE

_AMOUNT_PATTERN = r"^-?[0-9]{1,16}([.][0-9]{1,2})?\z"
_CAST_TEMPLATES = {
    "date": "try_to_date({}, 'yyyyMMdd')",
    "money": f"try_cast({{}} AS {MONEY_TYPE})",
    "number": "try_cast({} AS double)",
    "flag": "try_cast({} AS boolean)",
}


def cut_fields(layout: Layout) -> Column:
    """Split ``line`` into ``fields``. The array, or an element of it, is null on a wrong length or invalid UTF-8."""
    if layout.separator is not None:
        separator = quoted("\\Q" + layout.separator + "\\E")
        return F.expr(f"split(try_validate_utf8(string(line)), {separator})")
    widths = [field.width for field in layout.fields]
    starts = accumulate(widths, initial=1)
    field_exprs = [
        f"try_validate_utf8(string(substring(line, {start}, {width})))"
        for start, width in zip(starts, widths)
    ]
    return F.expr(
        f"IF(length(line) = {sum(widths)}, array({', '.join(field_exprs)}), NULL)"
    )


def build_field_text_exprs(layout: Layout) -> dict[Field, str]:
    """Build a SQL expression for each field's trimmed text, converting empty strings to null."""
    return {
        field: f"nullif(trim(get(fields, {index})), '')"
        for index, field in enumerate(layout.fields)
    }


def reject_reason(layout: Layout) -> Column:
    """Return the first check that ``fields`` fails (layout, date, amount, number or flag), or null if it is valid."""
    text_exprs = build_field_text_exprs(layout)
    has_null_field = " OR ".join(
        f"get(fields, {index}) IS NULL" for index in range(len(text_exprs))
    )
    reason = F.when(
        F.expr(f"{has_null_field} OR size(fields) > {len(text_exprs)}"), "layout"
    )
    for text_expr in (
        text_expr for field, text_expr in text_exprs.items() if field.kind == "date"
    ):
        reason = reason.when(
            F.expr(text_expr).isNotNull() & parse_compact_date(text_expr).isNull(),
            "date",
        )
    for text_expr in (
        text_expr for field, text_expr in text_exprs.items() if field.kind == "money"
    ):
        reason = reason.when(~F.expr(text_expr).rlike(_AMOUNT_PATTERN), "amount")
    for field, text_expr in text_exprs.items():
        if field.kind in ("number", "flag"):
            cast_expr = _CAST_TEMPLATES[field.kind].format(text_expr)
            reason = reason.when(
                F.expr(f"{text_expr} IS NOT NULL AND {cast_expr} IS NULL"), field.kind
            )
    return reason


def build_typed_columns(layout: Layout) -> list[Column]:
    """Cast the ``fields`` of a valid record to named, typed columns."""
    return [
        F.expr(
            _CAST_TEMPLATES.get(field.kind, "{}").format(text_expr)
            + f" AS {field.name}"
        )
        for field, text_expr in build_field_text_exprs(layout).items()
    ]


def split_rejects(lines_df: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """Return the valid, typed records and the rejected lines with their ``reason``. Both keep the other columns."""
    passthrough_columns = [column for column in lines_df.columns if column != "line"]
    parsed_df = lines_df.withColumn("fields", cut_fields(layout)).withColumn(
        "reason", reject_reason(layout)
    )
    valid_df = parsed_df.filter("reason IS NULL").select(
        *passthrough_columns, *build_typed_columns(layout)
    )
    return valid_df, parsed_df.filter("reason IS NOT NULL").drop("fields")


def read_records(
    spark: SparkSession, path: str | list[str], layout: Layout
) -> tuple[DataFrame, DataFrame]:
    """Read plain delimited or fixed-width files and apply ``split_rejects``, adding each line's source ``path``.

    Unlike a delivered archive, a plain file of any size is splittable across tasks, but line numbers are unavailable.
    """
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS path", "binary(value) AS line"
    )
    return split_rejects(lines_df.filter("length(line) > 0"), layout)
