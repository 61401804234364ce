"""Generate a copy of the sample tables with synthetic data quality issues, at a far higher rate than any real feed."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from ledgerwatch.sources.schemas import SCHEMAS
from tests.support import write_feeds

_PRESERVED_COLUMNS = {"seq_id", "path", "content"}
_NON_NULL_COLUMNS = {
    "table_date",
    "channel",
    "list_name",
    "inserted_at",
    "feed",
    "file_name",
    "site",
}
_EDGE_CASE_TIMES = [
    "0",
    "10000",
    "010001",
    "235959",
    "240000",
    "126000",
    "120060",
    "1234567",
    "+12345",
    "12 345",
    "１２００",
]


def _corrupt_value(column: str, value, sampled_value, rng: random.Random):
    candidates = (
        [sampled_value] if column in _NON_NULL_COLUMNS else [sampled_value, None]
    )
    if isinstance(value, str):
        candidates += [f"  {value} ", f" {value}", "", " ", value.lower(), value + "\n"]
        candidates += (
            [rng.choice(_EDGE_CASE_TIMES)] * 4 if column.endswith("_time") else []
        )
    elif isinstance(value, datetime):
        candidates += [
            value.replace(
                minute=value.minute // 5 * 5, second=0, microsecond=rng.choice([0, 1])
            )
        ]
    elif isinstance(value, date):
        candidates += [value + timedelta(days=rng.choice([-4, -3, -1, 1, 2]))] * 2
        candidates += (
            []
            if column in _NON_NULL_COLUMNS
            else [rng.choice([date.min, date(1900, 1, 1), date.max])]
        )
    elif isinstance(value, Decimal):
        candidates += [value + Decimal("0.99"), -value, Decimal(0)]
    return rng.choice(candidates)


def write_messy_copy(
    data_dir: str, output_dir: Path, seed: int, corruption_rate: float = 0.015
) -> str:
    """Corrupt values at ``corruption_rate`` and add near-duplicate rows that tie with their originals."""
    rng, feeds = random.Random(seed), {}
    for name in SCHEMAS:
        rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        preserved_columns = _PRESERVED_COLUMNS | (
            {"table_date"} if name.endswith("_master") else set()
        )
        duplicates = [dict(row) for row in rng.choices(rows, k=len(rows) // 12)]
        for index, row in enumerate(duplicates):
            if "seq_id" in row:
                row["seq_id"] = rng.choice([-1, 1]) * (10**12 + index)
            if "path" in row:
                row["path"] = f"{index}/{row['path']}"
        for batch, probability in (
            (rows, corruption_rate),
            (duplicates, 8 * corruption_rate),
        ):
            for row in batch:
                for column in row:
                    if column not in preserved_columns and rng.random() < probability:
                        row[column] = _corrupt_value(
                            column, row[column], rng.choice(rows)[column], rng
                        )
        feeds[name] = rng.sample(rows + duplicates, len(rows) + len(duplicates))
    return write_feeds(output_dir, **feeds)
