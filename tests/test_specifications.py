"""Compare queries with their SQL specifications, on the sample tables and on a much dirtier copy."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerwatch.periods import ALL_DAYS
from ledgerwatch.plans import catalog
from ledgerwatch.plans.queries import daily_detection_run
from ledgerwatch.specs import has_specification
from ledgerwatch.workbench import REPORT_DAY, RUN_DATES, WATCHLIST_DATES, open_desk
from tests.messy import write_messy_copy
from tests.support import find_plaintext_id_columns, discover_queries

QUERIES = {
    name: query for name, query in discover_queries().items() if has_specification(name)
}
LIST_MODELS = {
    model.name: model for model in (*catalog.MORNING_LISTS, *catalog.EVENING_LISTS)
}

# On the dirty copy, list models are read from the tables written by one pipeline run instead of from their queries.
CASES = [(name, "sample") for name in QUERIES] + [
    (name, "messy") for name in QUERIES if name not in LIST_MODELS
]


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "messy": write_messy_copy(sample_dir, tmp_path_factory.mktemp("messy"), seed=1),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Submit the selected cases to a thread pool up front, since a single small query leaves most cores idle."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def desk(spark, folders):
    return open_desk(spark, folders["messy"], encrypted=True)


@pytest.fixture(scope="module")
def stored_lists(desk):
    def get_date_range(model):
        if model in (catalog.trace_ip_device, catalog.shared_device_accounts):
            return WATCHLIST_DATES
        return (
            REPORT_DAY
            if model.per_day or model.watchlist or model.cumulative
            else RUN_DATES
        )

    outputs = {}
    for date_range in (RUN_DATES, WATCHLIST_DATES, REPORT_DAY):
        outputs |= desk.run(
            [
                model
                for model in LIST_MODELS.values()
                if get_date_range(model) == date_range
            ],
            date_range,
        )
    return outputs | {catalog.net_ledger: desk.read(catalog.net_ledger, ALL_DAYS)}


def test_stored_lists_contain_no_plaintext_identifiers(desk, stored_lists):
    assert find_plaintext_id_columns(desk.warehouse.root.path) == set()
