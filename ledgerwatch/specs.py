"""Reference queries in plain DuckDB SQL, against which the Spark code is tested.

They live in a ``sql`` folder next to the code, one SELECT per file, and are written for clarity
rather than scale. A statement can reference another by its file name, a trimmed feed as ``<feed>_rows``,
and a code set from ``ledgerwatch.codes`` as ``$NAME``. The ``RATIO(n; d)`` macro divides two integers,
rounding half away from zero to two decimal places, and returns 0 if the divisor is zero or null.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path
from string import Template

from ledgerwatch import codes
from ledgerwatch.functions.text import quoted
from ledgerwatch.sources.schemas import SCHEMAS

_RATIO_SQL = (
    r"(CASE WHEN (\2) <> 0 THEN sign(\1) * sign(\2)"
    r" * ((200 * abs((\1)::HUGEINT) + abs((\2)::HUGEINT)) // (2 * abs((\2)::HUGEINT))) / 100 ELSE 0 END)"
)


def _expand_macros(sql: str, code_sets: dict[str, str]) -> str:
    return re.sub(
        r"RATIO\(([^;]+); ((?:[^()]|\([^()]*\))+)\)",
        _RATIO_SQL,
        Template(sql).substitute(code_sets),
    )


@cache
def _load_statements() -> dict[str, str]:
    code_sets = {
        name: f"({', '.join(map(quoted, sorted(value)))})"
        for name, value in vars(codes).items()
        if isinstance(value, frozenset)
    }
    statements = {
        file.stem: _expand_macros(file.read_text(encoding="utf-8"), code_sets)
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }
    for feed, schema in SCHEMAS.items():
        trim_exprs = ", ".join(
            f"trim({name}, ' ') AS {name}"
            for name in re.findall(r"(\w+) string", schema)
        )
        statements[f"{feed}_rows"] = f"SELECT * REPLACE ({trim_exprs}) FROM {feed}\n"
    return statements


def has_specification(name: str) -> bool:
    return name in _load_statements()


def get_specification_sql(name: str) -> str:
    """Return the named statement with its dependencies inlined as CTEs. It only needs views named after the feeds."""
    statements, ctes = _load_statements(), {}

    def collect_dependencies(statement_name: str) -> None:
        for dependency in re.findall(
            r"\b(?:FROM|JOIN) (\w+)", statements[statement_name]
        ):
            if dependency in statements and dependency not in ctes:
                collect_dependencies(dependency)
                ctes[dependency] = f"{dependency} AS (\n{statements[dependency]})"

    collect_dependencies(name)
    return (
        "WITH "
        + ",\n".join([*ctes.values(), f"result AS (\n{statements[name]})"])
        + "\nSELECT * FROM result"
    )
