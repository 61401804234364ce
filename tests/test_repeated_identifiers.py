"""Test that an identifier repeated across a row's columns is decrypted only once."""

from pyspark.sql import functions as F

from ledgerwatch.functions.crypto import Cipher, get_encrypted_columns
from tests.support import collect_sorted_rows

COLUMNS = ["act_no", "acct_nbr_ori", "own_trans_acct"]
ROWS = [
    (None, None, "1"),
    (None, "1", ""),
    ("", "", None),
    ("1", None, "1"),
    ("1", "1", "2"),
    ("1", "2", "2"),
]


def test_repeated_and_missing_identifiers_round_trip(spark, cipher):
    decrypted_df = cipher.decrypt_columns(
        cipher.encrypt_columns(spark.createDataFrame(ROWS, COLUMNS), COLUMNS)
    )
    assert (
        decrypted_df.columns,
        get_encrypted_columns(decrypted_df),
        collect_sorted_rows(decrypted_df),
    ) == (COLUMNS, [], ROWS)


def test_repeated_identifier_is_decrypted_once(spark, cipher, monkeypatch):
    encrypted_df = cipher.encrypt_columns(
        spark.createDataFrame([("1", "1", "2")], COLUMNS), COLUMNS
    )
    monkeypatch.setattr(Cipher, "decrypt", lambda self, ciphertext: F.expr("uuid()"))
    [(account, original, counterparty)] = collect_sorted_rows(
        cipher.decrypt_columns(encrypted_df)
    )
    assert account == original != counterparty
