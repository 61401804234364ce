"""Sync alert notices from an external database, re-encrypting them from the sender's key to ours."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.crypto import Cipher, SenderCipher
from ledgerwatch.functions.text import flag, present
from ledgerwatch.periods import ALL_DAYS, DateRange
from ledgerwatch.session import run_concurrently
from ledgerwatch.sinks.tables import Table
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.sources.database import extract_batches

SOURCE_ENCRYPTED_COLUMNS = ("account", "id", "birthdate")
TARGET_ENCRYPTED_COLUMNS = ("account", "id")


def rekey_columns(
    df: DataFrame,
    sender_cipher: SenderCipher,
    cipher: Cipher,
    decrypt_cols: Sequence[str],
    encrypt_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Decrypt ``decrypt_cols`` with the sender's key and re-encrypt ``encrypt_cols`` with ours, in one projection.

    Returns the rekeyed rows and, unchanged, the rows in which any non-empty value fails to decrypt.
    """
    decrypted_cols = {
        name: F.trim(sender_cipher.try_decrypt(F.col(name))) for name in decrypt_cols
    }
    decryption_failed = F.lit(False)
    for name, value in decrypted_cols.items():
        decryption_failed |= flag(present(name) & value.isNull())
    valid_df = (
        df.filter(~decryption_failed)
        .withColumns(decrypted_cols)
        .replace("", None, list(encrypt_cols))
    )
    return cipher.encrypt_columns(valid_df, encrypt_cols), df.filter(decryption_failed)


@dataclass(frozen=True)
class NoticeSync:
    warehouse: Warehouse
    sender: SenderCipher
    cipher: Cipher

    @property
    def table(self) -> Table:
        return self.warehouse.table("loaded/alert_notices")

    @property
    def rejects(self) -> Table:
        return self.warehouse.table("rejects/alert_notices")

    @property
    def archive(self) -> Table:
        return self.warehouse.archive("alert_notices")

    def run(self, source: DataFrame, days: DateRange = ALL_DAYS) -> None:
        """Overwrite the batches in ``days`` from the source, then archive the stored rows."""
        batches = extract_batches(source, "notify_date", days).select(
            "table_date", *source.columns
        )
        accepted_df, rejected_df = rekey_columns(
            batches,
            self.sender,
            self.cipher,
            SOURCE_ENCRYPTED_COLUMNS,
            TARGET_ENCRYPTED_COLUMNS,
        )

        def write_and_archive() -> None:
            self.table.write_batch(accepted_df, days)
            self.archive.write_batch(self.table.read(days), days)

        run_concurrently(
            self.warehouse.spark,
            [write_and_archive, lambda: self.rejects.write_batch(rejected_df, days)],
        )

    def read(self, days: DateRange = ALL_DAYS) -> DataFrame:
        return self.cipher.decrypt_columns(self.table.read(days))
