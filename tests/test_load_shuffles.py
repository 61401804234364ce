"""Tests that rejecting unreadable archives adds no shuffle of the lines from readable ones."""

from ledgerwatch.ingest.files import FileLoader
from ledgerwatch.sources.layouts import LEDGER
from ledgerwatch.workbench import POLL_TIME
from tests.deliveries import make_landing_file, make_posting_line
from tests.support import collect_sorted_rows, count_shuffled_rows

NUM_LINES = 3000


def test_lines_are_shuffled_once_for_parsing_and_once_per_table(
    spark, feeds_of, warehouse, cipher, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    zip_members = {
        "POSTINGS": b"\n".join(
            make_posting_line(act_no=f"{number:012}") for number in range(NUM_LINES)
        )
    }
    # The second archive is synthetic and deliberately corrupt.
    files = [
        make_landing_file("S1", "ledger", "L_20260301.zip", zip_members),
        make_landing_file("S2", "ledger", "L_20260301.zip", b"PK"),
    ]
    landing_df = feeds_of(landing_files=files)["landing_files"]
    loader = FileLoader(warehouse, cipher, [LEDGER])
    assert (
        count_shuffled_rows(spark, lambda: loader.load_new(landing_df, POLL_TIME))
        < 4 * NUM_LINES
    )
    assert collect_sorted_rows(loader.handled(), "site", "outcome", "rows_loaded") == [
        ("S1", "loaded", NUM_LINES),
        ("S2", "failed", 0),
    ]
