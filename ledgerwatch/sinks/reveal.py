"""Decryption of results computed on ciphertext, so that they match the same models' output on plaintext feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.crypto import Cipher, get_encrypted_columns
from ledgerwatch.functions.identity import surrogate_key
from ledgerwatch.functions.traits import TRAITS
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.joins import join_lookup


def with_recomputed_customer_key(df: DataFrame) -> DataFrame:
    """Recompute ``cust_key``, if present, from the current ``id``.

    Hashes of plaintext IDs can be brute-forced, so they are never stored.
    """
    return (
        df.withColumn("cust_key", surrogate_key("id", "id_dup_no"))
        if "cust_key" in df.columns
        else df
    )


def _with_min_ring_id(rings: DataFrame) -> DataFrame:
    """Set ``ring_id`` to the ring's minimum ``act_no``. An ID computed on ciphertext refers to an arbitrary member."""
    joined_df = join_lookup(
        rings, aggregate_by_key(rings, ["ring_id"], smallest="min(act_no)"), ["ring_id"]
    )
    return joined_df.withColumn("ring_id", F.col("smallest")).select(*rings.columns)


def decrypt_identifiers(df: DataFrame, cipher: Cipher) -> DataFrame:
    """Decrypt the identifiers of a stored feed, history or rule output, and drop their derived trait columns."""
    if not get_encrypted_columns(df):
        return df
    decrypted_df = with_recomputed_customer_key(
        cipher.decrypt_columns(df.drop(*TRAITS))
    )
    return (
        _with_min_ring_id(decrypted_df)
        if "ring_id" in decrypted_df.columns
        else decrypted_df
    )
