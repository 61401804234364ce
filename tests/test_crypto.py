import base64
import hmac
import re

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ledgerwatch import credentials
from ledgerwatch.functions.crypto import Cipher, get_encrypted_columns
from tests.support import STORAGE_KEY

VALUES = ["000000000001", "000000000001", "a", "A", "帳號", "x" * 500]
NON_EMPTY_FILTER = "plain <> ''"


@pytest.fixture
def values(spark):
    return spark.createDataFrame(
        [(value, value) for value in [*VALUES, "", None]], "plain string, secret string"
    )


def test_decryption_restores_values_blanks_and_nulls(cipher, values):
    encrypted_df = cipher.encrypt_columns(values, ["secret"])
    decrypted_df = cipher.decrypt_columns(encrypted_df)
    assert [row.secret for row in decrypted_df.collect()] == [*VALUES, "", None]
    assert (
        get_encrypted_columns(encrypted_df),
        get_encrypted_columns(decrypted_df),
    ) == (["secret"], [])


def test_ciphertexts_match_only_for_same_value_and_key(spark, cipher, values):
    def collect_ciphertexts(encryptor):
        return {
            row.plain: row.secret
            for row in encryptor.encrypt_columns(values, ["secret"])
            .filter(NON_EMPTY_FILTER)
            .collect()
        }

    ciphertexts = collect_ciphertexts(cipher)
    assert ciphertexts == collect_ciphertexts(Cipher(spark, STORAGE_KEY))
    assert len(set(ciphertexts.values())) == len(set(VALUES))
    assert set(ciphertexts.values()).isdisjoint(
        collect_ciphertexts(Cipher(spark, "another made-up key")).values()
    )


def test_nonce_is_standard_hmac_of_plaintext(cipher, values):
    nonce_key = hmac.digest(STORAGE_KEY.encode(), b"nonce", "sha256")
    for row in (
        cipher.encrypt_columns(values, ["secret"]).filter(NON_EMPTY_FILTER).collect()
    ):
        assert (
            base64.b64decode(row.secret, validate=True)[:12]
            == hmac.digest(nonce_key, row.plain.encode(), "sha256")[:12]
        )


def test_decryption_with_wrong_key_raises(spark, cipher, values):
    with pytest.raises(SparkRuntimeException):
        Cipher(spark, "another made-up key").decrypt_columns(
            cipher.encrypt_columns(values, ["secret"])
        ).collect()


def test_keys_do_not_appear_in_query_plans(cipher, values, capsys):
    round_trip_df = values.select(
        cipher.decrypt(cipher.encrypt(F.col("secret"))).alias("again")
    )
    round_trip_df.collect()
    round_trip_df.explain("extended")
    plan = capsys.readouterr().out.lower()
    assert "aesencrypt" in plan
    assert not re.search("0x[0-9a-f]", plan)
    assert hmac.digest(STORAGE_KEY.encode(), b"cipher", "sha256").hex() not in plan


def test_missing_storage_key_raises(monkeypatch):
    monkeypatch.delenv("LEDGERWATCH_KEY")
    with pytest.raises(RuntimeError, match="LEDGERWATCH_KEY"):
        credentials.get_storage_key()
