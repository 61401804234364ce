"""Test helpers for building small feed tables and comparing results."""

from __future__ import annotations

import inspect
import re
from collections import Counter
from collections.abc import Callable
from datetime import date, timedelta
from decimal import Decimal
from importlib import import_module
from itertools import count
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.sources.schemas import MONEY_TYPE, SCHEMAS
from ledgerwatch.specs import get_specification_sql
from ledgerwatch.workbench import REPORT_DATE

# Fake credentials for tests. NOTICE_KEY and password_of() match the sample tables.
STORAGE_KEY = "made-up storage key"
ROTATED_STORAGE_KEY = "made-up next key"
NOTICE_KEY = "demo-notice-key1"


def password_of(feed: str) -> str:
    return f"demo-{feed}"


_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(18, 2),
}
_IDENTIFIER_PATTERN = r"(^|_)(\d{12,14}|[A-Z]\d{9})($|[,/])"
_seq_ids = count(1)


def day(offset: int = 0) -> date:
    """Return the date ``offset`` days from the report date."""
    return REPORT_DATE + timedelta(days=offset)


def make_feed_table(name: str, rows: list[dict]) -> pa.Table:
    columns = re.findall(r"(\w+) (decimal\(18,2\)|\w+)", SCHEMAS[name])
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def write_feeds(output_dir: Path, **rows: list[dict]) -> str:
    """Write every feed table to ``output_dir``. Omitted columns are null, and omitted feeds are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_feed_table(name, rows.pop(name, [])), output_dir / f"{name}.parquet"
        )
    assert not rows
    return str(output_dir)


def posting(
    account, time, code, amount, balance=500, on=0, loaded=None, **overrides
) -> dict:
    """Build a posting for day offset ``on``, loaded the same day by default. A negative amount is a debit."""
    amount = Decimal(str(amount))
    return {
        "seq_id": next(_seq_ids),
        "cpu_date": day(on),
        "table_date": day(on if loaded is None else loaded),
        "txn_time": time,
        "act_no": account,
        "acct_nbr_ori": account,
        "func_code": code,
        "dr_flg": "1" if amount < 0 else "0",
        "txn_amt": abs(amount),
        "ps_bal": None if balance is None else Decimal(str(balance)),
        "cur": "TWD",
        "txn_type": "01",
        **overrides,
    }


def make_pass_through_postings(
    account, closing=500, last_time="092500", **kwargs
) -> list[dict]:
    """Two large deposits and two withdrawals of the same sum: a hit for the pass-through rule."""
    return [
        posting(account, "090000", "A403", 45000, closing + 45000, **kwargs),
        posting(account, "091000", "A403", 50000, closing + 95000, **kwargs),
        posting(account, "092000", "A501", -60000, closing + 35000, **kwargs),
        posting(account, last_time, "A501", -35000, closing, **kwargs),
    ]


def account(number, customer_id, month=date(2026, 2, 1), **overrides) -> dict:
    row = {
        "act_no": number,
        "id": customer_id,
        "id_dup_no": "0",
        "status_pba_code": "",
        "is_valid_act_flg": "Y",
    }
    return {"seq_id": next(_seq_ids), "table_date": month, **row, **overrides}


def make_customer(customer_id, month=date(2026, 2, 1), **overrides) -> dict:
    row = {
        "id": customer_id,
        "id_dup_no": "0",
        "id_type": "1",
        "birth_date": "19900101",
        "nation_code": "TW",
    }
    return {"seq_id": next(_seq_ids), "table_date": month, **row, **overrides}


def warning(number, on=0, warned=-40, **overrides) -> dict:
    row = {
        "act_no": number,
        "status_pba_code": "B",
        "warn_mark": "B",
        "is_valid_act_flg": "Y",
    }
    return {"table_date": day(on), "warn_date": day(warned), **row, **overrides}


def change(number, code, on, time="120000", **overrides) -> dict:
    row = {
        "act_no": number,
        "func_code": code,
        "txn_time": time,
        "txn_brh": "000001",
        "is_valid_act_flg": "Y",
    }
    return {"table_date": day(on), "txn_date": day(on), **row, **overrides}


def make_request(number, on, ip, channel="app", **overrides) -> dict:
    row = {
        "channel": channel,
        "act_no": number,
        "ip": ip,
        "func_code": "NB9010",
        "result_flg": "0",
    }
    return {
        "table_date": day(on),
        "log_req_date": day(on),
        "is_valid_act_flg": "Y",
        **row,
        **overrides,
    }


def make_lookup_entry(name, entry, on=0, **overrides) -> dict:
    return {"list_name": name, "entry": entry, "table_date": day(on), **overrides}


def count_rows_by_value(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        count_rows_by_value(result, *columns).elements(),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_specification(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, get_specification_sql(name))
    assert actual.column_names == expected.column_names
    assert count_rows_by_value(actual) == count_rows_by_value(expected)


def discover_queries() -> dict[str, Callable]:
    """Return every public function in the fraud detection ``queries`` modules, keyed by name."""
    packages = (
        "analytics",
        "ingest",
        "links",
        "plans",
        "prepare",
        "rules",
        "streaming",
    )
    modules = [import_module(f"ledgerwatch.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def list_data_files(directory: str) -> dict[Path, int]:
    """Map each data file under ``directory`` to its modification time."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(str(directory).removeprefix("file:")).rglob("part-*")
    }


def find_plaintext_id_columns(directory: str) -> set[str]:
    """Return the Parquet columns under ``directory`` with values that look like account numbers or customer IDs."""
    tables = [
        pq.ParquetFile(file).read()
        for file in list_data_files(directory)
        if file.suffix == ".parquet"
    ]
    assert tables
    return {
        name
        for table in tables
        for name in table.column_names
        if table[name].type == pa.string()
        and pc.any(pc.match_substring_regex(table[name], _IDENTIFIER_PATTERN)).as_py()
    }


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written by its Spark jobs."""
    context = spark.sparkContext
    job_group = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }

    def get_shuffle_write_records(stage_id: int) -> int:
        """Return the stage's shuffle write count, or 0 if it is missing from the status store.

        In a long-running session, Spark evicts skipped stages immediately. Those stages wrote no records.
        """
        try:
            return store.lastStageAttempt(stage_id).shuffleWriteRecords()
        except Py4JJavaError as error:
            if "No stage with id" not in error.java_exception.getMessage():
                raise
            return 0

    return sum(map(get_shuffle_write_records, stage_ids))
