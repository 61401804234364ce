from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerwatch.functions.crypto import SenderCipher
from ledgerwatch.ingest.notices import SOURCE_ENCRYPTED_COLUMNS, NoticeSync
from ledgerwatch.ingest.queries import notice_database_sync
from ledgerwatch.periods import DateRange
from ledgerwatch.sources.database import read_jdbc_batches
from ledgerwatch.sources.schemas import SCHEMAS
from tests.support import NOTICE_KEY, count_rows_by_value, collect_sorted_rows, run_sql

INSERTED_AT = datetime(2026, 2, 21, 3)


def encrypt_notice_value(value):
    return F.base64(F.aes_encrypt(value, F.lit(NOTICE_KEY), F.lit("ECB")))


@pytest.fixture
def source(spark):
    """Return synthetic notices, three of which are deliberately corrupted."""
    plaintexts = ("000000000042", "A000000001", "19xx", "", b"\xff\xfe")
    account, owner, birth_date, blank, invalid_utf8 = (
        spark.range(1)
        .select(*(encrypt_notice_value(F.lit(value)) for value in plaintexts))
        .first()
    )
    rows = [
        (account, owner, birth_date, "20260219120000"),
        (account, owner, birth_date, "20260219120000"),
        (account, "", blank, "20260220"),
        (None, None, None, "20260220"),
        (account[:12], owner, birth_date, "20260220"),
        (account, "not base64!", birth_date, "20260220"),
        (account, owner, invalid_utf8, "20260220"),
        (account, owner, birth_date, "20260231"),
        (account, owner, birth_date, None),
    ]
    return spark.createDataFrame(
        [(*row, INSERTED_AT) for row in rows], SCHEMAS["alert_notices"]
    )


@pytest.fixture
def sync(spark, warehouse, cipher):
    return NoticeSync(warehouse, SenderCipher(spark, NOTICE_KEY), cipher)


def test_sync_reencrypts_notices_and_rejects_corrupt_rows(spark, sync, source, cipher):
    sync.run(source)
    assert count_rows_by_value(
        sync.read(), "table_date", *SOURCE_ENCRYPTED_COLUMNS
    ) == {
        (date(2026, 2, 19), "000000000042", "A000000001", "19xx"): 2,
        (date(2026, 2, 20), "000000000042", None, ""): 1,
        (date(2026, 2, 20), None, None, None): 1,
    }
    assert sync.rejects.read().count() == 3
    expected_ciphertext = (
        spark.range(1).select(cipher.encrypt(F.lit("000000000042"))).first()[0]
    )
    assert count_rows_by_value(sync.table.read(), "account") == {
        (expected_ciphertext,): 3,
        (None,): 1,
    }
    assert count_rows_by_value(sync.archive.read()) == count_rows_by_value(
        sync.table.read()
    )


def test_rerun_overwrites_only_its_date_partition(sync, source):
    sync.run(source)
    sync.run(source.filter("account IS NULL"), DateRange.day(date(2026, 2, 20)))
    assert count_rows_by_value(sync.read(), "table_date") == {
        (date(2026, 2, 19),): 2,
        (date(2026, 2, 20),): 1,
    }
    assert sync.rejects.read().isEmpty()


def test_synced_sample_notices_round_trip_to_source_ciphertext(spark, sample_dir):
    reencrypted_df = notice_database_sync(spark, sample_dir).withColumns(
        {name: encrypt_notice_value(F.col(name)) for name in SOURCE_ENCRYPTED_COLUMNS}
    )
    valid_length_filter = " AND ".join(
        f"coalesce(length({name}), 24) = 24" for name in SOURCE_ENCRYPTED_COLUMNS
    )
    expected = run_sql(
        sample_dir,
        f"FROM alert_notices WHERE try_strptime(notify_date[1:8], '%Y%m%d') IS NOT NULL AND {valid_length_filter}",
    )
    assert count_rows_by_value(
        reencrypted_df.drop("table_date")
    ) == count_rows_by_value(expected)


def test_batches_are_extracted_over_jdbc_by_date_prefix(spark):
    url = "jdbc:derby:memory:notices;create=true"
    notices_df = spark.createDataFrame(
        enumerate(["20260219", " 202602201200", "20260220", "20260221", "x"]),
        "N int, SENT string",
    )
    notices_df.write.option("createTableColumnTypes", "SENT VARCHAR(20)").jdbc(
        url, "notices"
    )
    days = DateRange(date(2026, 2, 19), date(2026, 2, 20))
    extracted_df = read_jdbc_batches(
        spark, url, "notices", "sent", days, slices=["N < 2", "N >= 2"]
    )
    assert extracted_df.rdd.getNumPartitions() == 4
    assert collect_sorted_rows(extracted_df, "n", "sent") == [
        (0, "20260219"),
        (1, "202602201200"),
        (2, "20260220"),
    ]
    with pytest.raises(ValueError):
        read_jdbc_batches(spark, url, "notices", "sent) OR (1 = 1", days)
