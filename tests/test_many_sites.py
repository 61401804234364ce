"""Tests that a load's output file count does not grow with the number of source sites."""

from dataclasses import replace

import pytest

from ledgerwatch.ingest.files import FileLoader
from ledgerwatch.sources.layouts import LEDGER
from ledgerwatch.streaming.arrivals import LandingStream
from ledgerwatch.streaming.triggers import replay
from ledgerwatch.workbench import POLL_TIME
from tests.deliveries import make_landing_file, make_posting_line
from tests.support import count_rows_by_value, list_data_files

SITES = [f"S{number}" for number in range(40)]


@pytest.fixture
def feeds(feeds_of):
    # The second line is synthetic and deliberately malformed.
    zip_members = {"POSTINGS": make_posting_line() + b"\nbad"}
    return feeds_of(
        landing_files=[
            make_landing_file(site, "ledger", "L_20260301.zip", zip_members)
            for site in SITES
        ]
    )


@pytest.fixture
def loader(warehouse, cipher):
    return FileLoader(warehouse, cipher, [LEDGER])


def assert_each_site_once_in_few_files(loader):
    for table in (loader.table(LEDGER), loader.archive(LEDGER), loader.rejects):
        assert count_rows_by_value(table.read(), "site") == {
            (site,): 1 for site in SITES
        }
        assert len(list_data_files(table.location.path)) <= 2


def test_batch_load_combines_sites_into_few_files(feeds, loader):
    loader.load(feeds["landing_files"], POLL_TIME)
    assert_each_site_once_in_few_files(loader)


def test_streaming_load_combines_sites_into_few_files(feeds, loader):
    replay(
        feeds,
        ["landing_files"],
        "int(substr(site, 2))",
        LandingStream(loader, POLL_TIME).start,
        deliveries=2,
    )
    assert_each_site_once_in_few_files(loader)


def test_retried_load_combines_sites_into_few_files(feeds, loader):
    for poller in (
        replace(loader, password_of=lambda feed: "made-up wrong password"),
        loader,
    ):
        poller.load_new(feeds["landing_files"], POLL_TIME)
    assert_each_site_once_in_few_files(loader)
