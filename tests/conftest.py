import os
from pathlib import Path

import pytest

from ledgerwatch.functions.crypto import Cipher
from ledgerwatch.session import create_session
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.sources.feeds import Feeds
from ledgerwatch.sources.layouts import DELIVERIES
from tests.support import (
    ROTATED_STORAGE_KEY,
    NOTICE_KEY,
    STORAGE_KEY,
    password_of,
    write_feeds,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Xmn1g -Dderby.stream.error.file={temp_dir / 'derby.log'}",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        # Use small buffers: the defaults suit large jobs and would dominate the runtime of thousands of tiny ones.
        "spark.buffer.pageSize": "1m",
        "spark.broadcast.blockSize": "128k",
        "spark.hadoop.parquet.hadoop.vectored.io.enabled": "false",
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def credentials():
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv("LEDGERWATCH_KEY", STORAGE_KEY)
        monkeypatch.setenv("LEDGERWATCH_NEXT_KEY", ROTATED_STORAGE_KEY)
        monkeypatch.setenv("LEDGERWATCH_NOTICE_KEY", NOTICE_KEY)
        for delivery in DELIVERIES:
            monkeypatch.setenv(
                f"LEDGERWATCH_PASSWORD_{delivery.feed.upper()}",
                password_of(delivery.feed),
            )
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def cipher(spark) -> Cipher:
    return Cipher(spark, STORAGE_KEY)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def feeds_of(spark, tmp_path_factory):
    """Return a factory that builds feed tables from lists of rows keyed by feed name."""
    return lambda **rows_by_feed: Feeds(
        spark, write_feeds(tmp_path_factory.mktemp("feeds"), **rows_by_feed)
    )


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session options, and unset them on teardown."""
    changed_keys = []

    def set_options(options):
        for key, value in options.items():
            changed_keys.append(key)
            spark.conf.set(key, value)

    yield set_options
    for key in changed_keys:
        spark.conf.unset(key)
