"""Deterministic encryption of identifiers, so that encrypted columns remain usable as join keys."""

from __future__ import annotations

import copy
import hmac
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

IDENTIFIER_COLUMNS = frozenset(
    """accounts acct_nbr_ori act_no act_no_in act_no_out counterparty id listed_act marked_act origin own_trans_acct
    payee ring_id sources trns_in_act""".split()
)
"""Columns that hold account numbers or customer IDs in any feed, history table or list."""


class _DelimitedFormat(NamedTuple):
    """Format of a delimited identifier list: separator, split regex and each element's plaintext prefix length."""

    separator: str
    boundary: str
    plain_lead: int


# Base64 can contain slashes, but never commas or the underscore that follows a source's status prefix.
DELIMITED_ID_FORMATS = {
    "accounts": _DelimitedFormat(",", ",", 0),
    "sources": _DelimitedFormat("/", "/(?=._)", 2),
}

_KEY_METADATA_FIELD = "encrypted_under"
_KEY_ID_BYTES = 4


class KeyMismatchError(ValueError):
    """Raised when a join or merge would mix encryption keys, or plaintext and ciphertext, so no rows could match."""


def _redacted_literal(spark: SparkSession, value: bytes) -> Column:
    """Wrap a constant in a scalar subquery so that, unlike a literal, it stays out of query plans and logs."""
    return spark.createDataFrame(pa.table({"secret": [value]})).scalar()


def _derive_key(secret: str, purpose: bytes) -> bytes:
    return hmac.digest(secret.encode(), purpose, "sha256")


class Cipher:
    """Deterministic AES-256-GCM, with the nonce derived from an HMAC-SHA-256 (RFC 2104) of the value under a second key.

    Equal values produce equal ciphertexts across tables and runs. This reveals equality, by design, and
    length, but nothing else. Every ciphertext ends with its public key ID (``label``). Decrypting with the
    wrong key or a tampered ciphertext fails instead of returning garbage. During key rotation, ``retired``
    is the previous secret and is used only for decryption.
    """

    def __init__(self, spark: SparkSession, secret: str, retired: str | None = None):
        secrets_by_key_id = {
            _derive_key(master_key, b"label")[:_KEY_ID_BYTES].hex(): master_key
            for master_key in (secret, retired)
            if master_key
        }
        nonce_key = _derive_key(secret, b"nonce").ljust(64, b"\0")
        key_material = {
            f"_key_{key_id}": _derive_key(master_key, b"cipher")
            for key_id, master_key in secrets_by_key_id.items()
        }
        key_material["_inner_pad"] = bytes(byte ^ 0x36 for byte in nonce_key)
        key_material["_outer_pad"] = bytes(byte ^ 0x5C for byte in nonce_key)
        self.labels = list(secrets_by_key_id)
        self.label = self.labels[0]
        key_material["_label"] = bytes.fromhex(self.label)
        self._secrets = {
            name: _redacted_literal(spark, value)
            for name, value in key_material.items()
        }

    def encrypt(self, value: Column) -> Column:
        """Encrypt a string or binary column to Base64 ciphertext. Null and empty values are preserved."""
        plaintext = value.cast("binary")
        inner_digest = F.unhex(
            F.sha2(F.concat(self._secrets["_inner_pad"], plaintext), 256)
        )
        nonce = F.unhex(
            F.substring(
                F.sha2(F.concat(self._secrets["_outer_pad"], inner_digest), 256), 1, 24
            )
        )
        encrypted = F.aes_encrypt(
            plaintext,
            self._secrets[f"_key_{self.label}"],
            F.lit("GCM"),
            F.lit("NONE"),
            nonce,
        )
        encoded = F.base64(F.concat(encrypted, self._secrets["_label"]))
        return F.when(F.length(plaintext) == 0, "").otherwise(
            F.replace(encoded, F.lit("\r\n"))
        )

    def decrypt(self, ciphertext: Column) -> Column:
        """Decrypt each value with the key that matches its embedded key ID."""
        decoded = F.unbase64(ciphertext)
        encrypted = F.substring(decoded, 1, F.length(decoded) - _KEY_ID_BYTES)
        key_id = extract_key_id(ciphertext)
        plaintext = F.when(F.coalesce(ciphertext == "", F.lit(True)), ciphertext)
        for known_key_id in self.labels:
            decrypted = F.aes_decrypt(encrypted, self._secrets[f"_key_{known_key_id}"])
            plaintext = plaintext.when(
                key_id == known_key_id.upper(), decrypted.cast("string")
            )
        return plaintext.otherwise(
            F.raise_error(F.concat(F.lit("A value is under the unknown key "), key_id))
        )

    def protect(self, df: DataFrame) -> DataFrame:
        """Encrypt any identifier columns that are still plaintext."""
        plaintext_columns = [
            name
            for name in get_identifier_columns(df)
            if name not in get_encrypted_columns(df)
        ]
        return self.encrypt_columns(df, plaintext_columns) if plaintext_columns else df

    def encrypt_columns(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Encrypt columns, reusing the first's ciphertext for equal values (common for a posting's two account numbers)."""
        if delimited_columns := DELIMITED_ID_FORMATS.keys() & columns:
            raise ValueError(
                f"Encrypt the members of {sorted(delimited_columns)} one by one, before they are joined."
            )
        return mark_encrypted(
            _convert_columns_with_reuse(df, columns, self.encrypt), columns, self.label
        )

    def decrypt_columns(
        self, df: DataFrame, columns: Iterable[str] | None = None
    ) -> DataFrame:
        """Decrypt the given columns, defaulting to all columns marked as encrypted."""
        return self._converted(
            df,
            get_encrypted_columns(df) if columns is None else list(columns),
            Cipher.decrypt,
        )

    def reencrypt_columns(self, df: DataFrame) -> DataFrame:
        """Re-encrypt all encrypted columns with the current key. Input values may use any known key."""
        columns = get_encrypted_columns(df)
        delimited_columns = [name for name in columns if name in DELIMITED_ID_FORMATS]
        reencrypted_df = self._converted(
            df,
            delimited_columns,
            lambda cipher, value: cipher.encrypt(cipher.decrypt(value)),
        )
        if scalar_columns := [
            name for name in columns if name not in delimited_columns
        ]:
            reencrypted_df = self.encrypt_columns(
                self.decrypt_columns(reencrypted_df, scalar_columns), scalar_columns
            )
        return mark_encrypted(reencrypted_df, columns, self.label)

    def _converted(
        self,
        df: DataFrame,
        columns: list[str],
        convert: Callable[[Cipher, Column], Column],
    ) -> DataFrame:
        """Apply ``convert`` to columns. Delimited lists are converted element by element and then re-sorted.

        Spark does not allow scalar subqueries in lambda expressions, so the secrets are passed as temporary columns.
        """
        lambda_cipher = copy.copy(self)

        def convert_elements(name: str) -> Column:
            separator, split_pattern, prefix_length = DELIMITED_ID_FORMATS[name]
            converted = F.transform(
                F.split(name, split_pattern),
                lambda element: F.concat(
                    element.substr(1, prefix_length),
                    convert(lambda_cipher, F.substr(element, F.lit(prefix_length + 1))),
                ),
            )
            return F.array_join(F.sort_array(converted), separator)

        if delimited_columns := DELIMITED_ID_FORMATS.keys() & columns:
            lambda_cipher._secrets = {name: F.col(name) for name in self._secrets}
            df = df.withColumns(self._secrets).withColumns(
                {name: convert_elements(name) for name in delimited_columns}
            )
            df = df.drop(*self._secrets)
        scalar_columns = [name for name in columns if name not in delimited_columns]
        return (
            _convert_columns_with_reuse(df, scalar_columns, partial(convert, self))
            if scalar_columns
            else df
        )


def _convert_columns_with_reuse(
    df: DataFrame, columns: Sequence[str], convert: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``convert`` to columns, reusing the first column's result for equal values in the same row."""
    first_column, *other_columns = columns
    converted = {first_column: F.col("_first")}
    for name in other_columns:
        converted[name] = F.when(
            F.col(name) == F.col(first_column), F.col("_first")
        ).otherwise(convert(F.col(name)))
    return (
        df.withColumn("_first", convert(F.col(first_column)))
        .withColumns(converted)
        .drop("_first")
    )


def extract_key_id(ciphertext: Column) -> Column:
    """Return a ciphertext's key ID as uppercase hex. This does not require the key."""
    return F.hex(F.substring(F.unbase64(ciphertext), -_KEY_ID_BYTES, _KEY_ID_BYTES))


def mark_encrypted(df: DataFrame, columns: Iterable[str], key: str | None) -> DataFrame:
    """Record the key ID in the columns' schema metadata so that stored tables are self-describing."""
    schema = df.schema
    for name in columns:
        if key and schema[name].metadata.get(_KEY_METADATA_FIELD) != key:
            df = df.withMetadata(name, {_KEY_METADATA_FIELD: key})
    return df


def mark_identifiers_encrypted(df: DataFrame, key: str | None) -> DataFrame:
    """Mark all identifier columns of a DataFrame derived from ciphertext. With no key, they are treated as plaintext."""
    return mark_encrypted(df, get_identifier_columns(df), key) if key else df


def get_identifier_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in IDENTIFIER_COLUMNS]


def get_encrypted_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if _KEY_METADATA_FIELD in field.metadata]


def get_schema_key_id(schema: StructType) -> str | None:
    """Return the key ID of a schema's encrypted columns, or None if there are none."""
    return require_common_key(
        {
            field.name: field.metadata[_KEY_METADATA_FIELD]
            for field in schema
            if _KEY_METADATA_FIELD in field.metadata
        }
    )


def require_common_key(key_ids: Mapping[str, str | None]) -> str | None:
    """Return the key ID shared by the named tables or columns, raising ``KeyMismatchError`` if they differ."""
    if len(distinct_key_ids := set(key_ids.values())) > 1:
        example_by_key_id = {key: name for name, key in reversed(key_ids.items())}
        details = " and ".join(
            f"{name} is {f'under key {key}' if key else 'plain'}"
            for key, name in example_by_key_id.items()
        )
        raise KeyMismatchError(
            f"Refusing to mix keys: {details}. Rotate all tables to one key first."
        )
    return next(iter(distinct_key_ids), None)


class SenderCipher:
    """Decrypt-only cipher for an upstream system's format: Base64-encoded AES-ECB with PKCS#7 padding."""

    _BASE64 = r"^(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

    def __init__(self, spark: SparkSession, key: str):
        if len(key.encode()) not in (16, 24, 32):
            raise ValueError("An AES key has 16, 24 or 32 bytes.")
        self._key = _redacted_literal(spark, key.encode())

    def try_decrypt(self, ciphertext: Column) -> Column:
        """Return the plaintext, or null if the value is missing or does not decrypt to valid UTF-8."""
        encrypted = F.when(
            (ciphertext != "") & ciphertext.rlike(self._BASE64), F.unbase64(ciphertext)
        )
        return F.try_validate_utf8(
            F.try_aes_decrypt(encrypted, self._key, F.lit("ECB"), F.lit("PKCS")).cast(
                "string"
            )
        )
