"""Tests for loading user-declared feeds, including cleaning steps, retries and row count reconciliation."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerwatch import codes
from ledgerwatch.ingest.files import FileLoader
from ledgerwatch.ingest.queries import configured_ingest_run
from ledgerwatch.ingest.reconciliation import ReconciliationError
from ledgerwatch.periods import ALL_DAYS
from ledgerwatch.plans.deliveries import run_load, with_deliveries
from ledgerwatch.plans.desk import Desk
from ledgerwatch.settings import Settings
from ledgerwatch.sources.layouts import LEDGER, WARNING_FLAGS, build_delivery_specs
from ledgerwatch.workbench import POLL_TIME
from tests.deliveries import make_landing_file, compute_expected_load, make_posting_line
from tests.support import (
    count_rows_by_value,
    find_plaintext_id_columns,
    collect_sorted_rows,
)

MARCH_FIRST = date(2026, 3, 1)
DECLARATIONS = {
    "ledger": {"cleaning": ["ledgerwatch.ingest.cleaning:drop_without_account"]},
    "model_scores": {
        "prefix": "SCORE_",
        "extension": ".txt",
        "separator": ",",
        "fields": ["act_no", "oper_date:date", "act_fraud_score:number"],
    },
    "welfare": {
        "extension": ".dat",
        "fields": ["entry:secret:12"],
        "table": "lookup_lists",
        "constants": {"list_name": "low_income"},
    },
}


def test_sample_cleaning_retries_and_counts_match_reference(spark, sample_dir):
    loaded_rows, _, outcomes = compute_expected_load(
        pq.read_table(f"{sample_dir}/landing_files.parquet").to_pylist()
    )
    expected = []
    for site, feed, batch_date, outcome, valid_count, rejected_count in outcomes:
        rows, amounts, dates = (
            [row[4:] for row in loaded_rows[feed] if row[2:4] == (site, batch_date)],
            [],
            [],
        )
        if feed.endswith("ledger"):
            rows = [row for row in rows if row[2] is not None]
            amounts = [row[6] for row in rows]
            dates = [row[0] or batch_date for row in rows]
        elif feed == "account_master":
            rows = [row for row in rows if row[3] not in codes.CLOSED]
            amounts = [row[6] for row in rows]
        poll = 1 + (feed == "ledger") if outcome == "loaded" else None
        counts = (
            valid_count + rejected_count,
            rejected_count,
            valid_count - len(rows),
            len(rows),
        )
        expected.append(
            (
                site,
                feed,
                batch_date,
                poll,
                *counts,
                sum(filter(None, amounts)),
                max(dates, default=None),
            )
        )
    assert any(batch[6] for batch in expected) and count_rows_by_value(
        configured_ingest_run(spark, sample_dir)
    ) == Counter(expected)


def test_declared_feeds_are_cleaned_and_loaded_into_model_input_tables(
    feeds_of, warehouse, cipher
):
    files = [
        make_landing_file(
            "A",
            "ledger",
            "L_20260301.zip",
            {"POSTINGS": make_posting_line() + b"\n" + make_posting_line(act_no="")},
        ),
        make_landing_file(
            "A",
            "model_scores",
            "SCORE_20260301.txt",
            b"000000000042,20260228,71.5\n000000000043,,high",
        ),
        make_landing_file("A", "model_scores", "README_20260302.txt", b"1,,1"),
        make_landing_file("A", "welfare", "20260301.dat", b"000000000042\n"),
    ]
    settings = Settings(
        MARCH_FIRST, MARCH_FIRST, deliveries=build_delivery_specs(DECLARATIONS)
    )
    pipeline = with_deliveries(
        Desk(feeds_of(landing_files=files), warehouse, settings, cipher)
    )
    log_df = run_load(
        pipeline,
        pipeline.feeds["landing_files"],
        POLL_TIME,
        ALL_DAYS,
        feeds=DECLARATIONS,
    )
    assert collect_sorted_rows(
        log_df, "feed", "rows_read", "rows_rejected", "rows_dropped", "rows_loaded"
    ) == [
        ("ledger", 2, 0, 1, 1),
        ("model_scores", 2, 1, 0, 1),
        ("welfare", 1, 0, 0, 1),
    ]
    assert collect_sorted_rows(pipeline.feeds["ledger"], "act_no") == [
        ("000000000042",)
    ]
    assert collect_sorted_rows(
        pipeline.feeds["model_scores"], "act_no", "act_fraud_score"
    ) == [("000000000042", 71.5)]
    assert collect_sorted_rows(
        pipeline.feeds["lookup_lists"], "list_name", "entry"
    ) == [("low_income", "000000000042")]
    assert [
        batch.section for batch in pipeline.seal(["lookup_lists"])["lookup_lists"]
    ] == ["low_income"]
    assert find_plaintext_id_columns(warehouse.root.path) == set()


def test_failed_batch_retries_do_not_count_toward_max_dates(
    feeds_of, warehouse, cipher
):
    files = [
        make_landing_file(
            "A", "ledger", f"L_2026020{n}.zip", {"POSTINGS": make_posting_line()}
        )
        for n in (1, 2, 3)
    ]
    loader = FileLoader(warehouse, cipher, [LEDGER])
    landing_df = feeds_of(landing_files=files)["landing_files"]
    replace(loader, password_of=lambda feed: "mistyped").load_new(
        landing_df, POLL_TIME, max_dates=1
    )
    assert collect_sorted_rows(loader.log.read(), "outcome", "failure") == [
        ("failed", "archive")
    ]
    for _ in range(2):
        loader.load_new(landing_df, POLL_TIME, max_dates=1)
    assert collect_sorted_rows(loader.log.read(), "poll", "rows_loaded") == [
        (2, 1),
        (2, 1),
        (3, 1),
    ]
    assert loader.read_rejects().isEmpty()


def test_cleaning_failure_is_isolated_to_affected_batches(feeds_of, warehouse):
    strict_spec = replace(
        WARNING_FLAGS,
        cleaning=(lambda df, day: df.filter(F.col("act_no").cast("int") > 0),),
    )
    invalid_spec = replace(
        WARNING_FLAGS,
        feed="unfit",
        cleaning=(lambda df, day: df.filter("no_such_column"),),
    )
    content_by_site = {
        "A": b"1||||||Y",
        "B": b"1||||||Y\nno number||||||Y",
        "C": b"0||||||Y",
    }
    files = [
        make_landing_file(site, "warning_flags", "20260301.csv", content)
        for site, content in content_by_site.items()
    ]
    files.append(make_landing_file("D", "unfit", "20260301.csv", content_by_site["A"]))
    loader = FileLoader(warehouse, None, [strict_spec, invalid_spec])
    loader.load(feeds_of(landing_files=files)["landing_files"], POLL_TIME)
    assert collect_sorted_rows(
        loader.log.read(), "site", "failure", "rows_dropped"
    ) == [
        ("A", None, 0),
        ("B", "cleaning", 0),
        ("C", None, 1),
        ("D", "cleaning", 0),
    ]
    assert collect_sorted_rows(loader.read(strict_spec), "site") == [("A",)]


def test_load_failing_row_count_reconciliation_is_not_logged(
    feeds_of, warehouse, monkeypatch
):
    original_rejected = FileLoader._rejected
    monkeypatch.setattr(
        FileLoader,
        "_rejected",
        lambda loader, lines_df: original_rejected(loader, lines_df).filter(
            "line_no < 3"
        ),
    )
    feeds = feeds_of(
        landing_files=[
            make_landing_file(
                "A", "warning_flags", "20260301.csv", b"1||||||Y\nbad\nlost"
            )
        ]
    )
    loader = FileLoader(warehouse, None, [WARNING_FLAGS])
    with pytest.raises(ReconciliationError, match="3 rows .* 1 loaded and 1 rejected"):
        loader.load(feeds["landing_files"], POLL_TIME)
    assert not loader.log.exists()
