"""Tests that models give the same results on encrypted and plaintext feeds, without the key or plaintext identifiers."""

from dataclasses import replace
from datetime import date

import pytest

from ledgerwatch.functions.crypto import Cipher, mark_identifiers_encrypted
from ledgerwatch.ingest.sealing import SealedFeeds, sync_encrypted_feeds
from ledgerwatch.links.counterparties import first_hop_links
from ledgerwatch.periods import DateRange
from ledgerwatch.plans import catalog
from ledgerwatch.prepare.logins import accounts_by_customer
from ledgerwatch.prepare.warnings import warning_status
from ledgerwatch.settings import Settings
from ledgerwatch.sinks.tables import Table
from tests.support import (
    ROTATED_STORAGE_KEY,
    STORAGE_KEY,
    account,
    day,
    list_data_files,
    make_lookup_entry,
    collect_sorted_rows,
    warning,
)

TODAY = DateRange.day(day())
SETTINGS = Settings(day(), day())


def test_customer_account_tie_is_broken_by_max_plaintext_number(
    feeds_of, warehouse, cipher
):
    accounts_by_owner = {
        f"A{n}": [f"{n}9", f"{n}10", f"{n}00000100000", f"{n}00000099999"][n % 3 :]
        for n in range(1, 10)
    }
    feeds = feeds_of(
        account_master=[
            account(number, owner)
            for owner in accounts_by_owner
            for number in accounts_by_owner[owner]
        ]
    )
    sync_encrypted_feeds(feeds, ["account_master"], warehouse, cipher)
    selected_df = accounts_by_customer(
        SealedFeeds.of(warehouse)["account_master"], TODAY
    ).drop("table_date")
    expected = [
        (owner, max(numbers), max(numbers))
        for owner, numbers in accounts_by_owner.items()
    ]
    assert (
        collect_sorted_rows(cipher.decrypt_columns(selected_df, selected_df.columns))
        == expected
    )


def test_model_rejects_encrypted_input_missing_required_derived_column(
    feeds_of, cipher
):
    feeds = feeds_of()
    with pytest.raises(ValueError, match="counterparty_branch"):
        first_hop_links(
            cipher.protect(feeds["ledger"]),
            warning_status(feeds["warning_flags"]),
            day(),
        )
    with pytest.raises(ValueError, match="act_order"):
        accounts_by_customer(cipher.protect(feeds["account_master"]), TODAY)


def test_encrypted_feed_sync_mirrors_source_and_rewrites_only_changed_partitions(
    feeds_of, warehouse, cipher
):
    old_entry = make_lookup_entry("partner", "000000000001", on=-30)
    undated_entry = make_lookup_entry("allow_ip", "10.1", table_date=None)
    encrypted_feeds = SealedFeeds.of(warehouse)
    sync_encrypted_feeds(
        feeds_of(lookup_lists=[old_entry, make_lookup_entry("subsidy", "withdrawn")]),
        ["lookup_lists"],
        warehouse,
        cipher,
    )
    old_files = list_data_files(
        encrypted_feeds.table("lookup_lists").folder(date(2026, 1, 19)).path
    )
    sync_encrypted_feeds(
        feeds_of(lookup_lists=[old_entry, undated_entry]),
        ["lookup_lists"],
        warehouse,
        cipher,
    )
    assert (
        old_files and old_files.items() <= list_data_files(warehouse.root.path).items()
    )
    assert collect_sorted_rows(
        cipher.decrypt_columns(encrypted_feeds.as_stored("lookup_lists")),
        "entry",
        "listed_act",
    ) == [
        (None, "000000000001"),
        ("10.1", None),
    ]


def test_concatenated_identifiers_are_reencrypted_individually_and_sorted(
    spark, cipher
):
    numbers = [f"{n * 37 % 101:012d}" for n in range(60)]
    encrypted_df = cipher.protect(
        spark.createDataFrame([(number,) for number in numbers], "act_no string")
    )
    concatenated_df = encrypted_df.selectExpr(
        "listagg(act_no, ',') AS accounts", "listagg('B_' || act_no, '/') AS sources"
    )
    assert "/" in concatenated_df.first().accounts
    reencrypted_df = Cipher(
        spark, ROTATED_STORAGE_KEY, retired=STORAGE_KEY
    ).reencrypt_columns(mark_identifiers_encrypted(concatenated_df, cipher.label))
    assert collect_sorted_rows(
        Cipher(spark, ROTATED_STORAGE_KEY).decrypt_columns(reencrypted_df)
    ) == [
        (
            ",".join(sorted(numbers)),
            "/".join(f"B_{number}" for number in sorted(numbers)),
        )
    ]
