import csv
from datetime import date
from pathlib import Path

import pytest

from ledgerwatch.periods import DateRange
from ledgerwatch.plans.exports import CSV_EXPORTS, export_query
from ledgerwatch.storage import Location
from tests.support import day

DAYS = DateRange(day(-1), day())
EDGE_CASE_TEXTS = [
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "\ttab\t",
    "\n",
    "back\\slash\\",
    '""',
    "#1",
    "午餐 🙂",
    "\\N",
    "007",
]


def read_folder_contents(folder) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes()
        for file in Path(folder.path).iterdir()
        if not file.name.startswith(".")
    }


def alerts(spark, *rows):
    return spark.createDataFrame(
        [(day(offset), *rest) for offset, *rest in rows],
        "table_date date, act_no string, note string",
    )


def test_export_file_name_can_use_next_day():
    assert (
        CSV_EXPORTS[0].file_name(date(2026, 2, 28), next_day=True)
        == "pass_through_EXPORT_20260301.csv"
    )


def test_daily_query_export_writes_standard_csv_and_overwrites_on_rerun(
    spark, warehouse, cipher
):
    encrypted_df = cipher.encrypt_columns(
        alerts(
            spark, (1, "x", "tomorrow"), *((0, "007", text) for text in EDGE_CASE_TEXTS)
        ),
        ["act_no"],
    )
    query = "SELECT act_no, note FROM {list} WHERE table_date >= :start AND table_date < :end"
    for _ in range(2):
        export_query(
            query,
            {"list": encrypted_df},
            [day()],
            "daily",
            ["act_no"],
            cipher,
            warehouse.exports,
        )

    records = []
    for file in Path(warehouse.exports.path, "period=2026-02-20").glob("part-*"):
        assert file.read_bytes().startswith(b"\xef\xbb\xbfact_no,")
        with file.open(encoding="utf-8-sig", newline="") as csv_file:
            records += [
                (record["act_no"], record["note"])
                for record in csv.DictReader(csv_file)
            ]
    assert sorted(records) == sorted(("007", text) for text in EDGE_CASE_TEXTS)


def test_assemble_uses_native_concat_when_file_system_supports_it(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    target, *parts = (
        Location(spark, str(tmp_path / name)) for name in ("whole", "b", "a")
    )
    vars(target)["_fs"] = raw_fs = spark._jvm.org.apache.hadoop.fs.RawLocalFileSystem()
    raw_fs.initialize(parts[0]._fs.getUri(), parts[0]._fs.getConf())
    assert target._fs.hasPathCapability(target._path, "fs.capability.paths.concat")
    target.assemble(parts)
    assert (tmp_path / "whole").read_text() == "ba"
