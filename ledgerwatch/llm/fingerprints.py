"""Composable fingerprints of turn sequences: a concatenation's fingerprint is the product of its parts' fingerprints.

A fingerprint is a struct of the sequence's turn count (``depth``), its word count (``words``), and one polynomial hash
(Karp and Rabin, 1987) per *lane*. Every fingerprint has an inverse, so a suffix's fingerprint is the quotient of two
prefix fingerprints. All operations are arithmetic on a few numbers, implemented as native Spark expressions.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
"""The hash modulus, small enough that the product of two residues fits in a long."""


@dataclass(frozen=True)
class Fingerprints:
    """Fingerprint operations for a fixed set of random bases. Fingerprint arguments are passed as column names."""

    lanes: int
    prime: int = PRIME

    def _struct(
        self, depth: str, words: str, hash_expr: Callable[[int], str]
    ) -> Column:
        hashes = [
            f"pmod({hash_expr(lane)}, {self.prime}L) AS hash{lane}"
            for lane in range(self.lanes)
        ]
        return F.expr(
            f"struct(bigint({depth}) AS depth, bigint({words}) AS words, {', '.join(hashes)})"
        )

    def _shifted(self, fingerprint: str, lane: int, exponent: str) -> str:
        """Return SQL for ``hash * base ** exponent`` modulo the prime, by square-and-multiply. Allows negative exponents."""
        base = random.Random(f"{self.lanes}/{lane}").randrange(2, self.prime)
        factor = (
            f"IF(bit = '0', 1, IF({exponent} < 0, {pow(base, -1, self.prime)}, {base}))"
        )
        step = f"(power, bit) -> power * power % {self.prime} * {factor} % {self.prime}"
        return f"{fingerprint}.hash{lane} * aggregate(split(bin(abs({exponent})), ''), 1L, {step}) % {self.prime}"

    @property
    def identity(self) -> Column:
        return self._struct("0", "0", lambda lane: "0")

    def digest(self, *columns: str) -> Column:
        """Return the fingerprint of a single turn, hashing ``columns`` and reading its word count from ``words``."""
        content = ", ".join(f"octet_length({column}), {column}" for column in columns)
        return self._struct(
            "1", "words", lambda lane: f"xxhash64({self.lanes}, {lane}, {content})"
        )

    def product(self, prefix: str, suffix: str) -> Column:
        return self._struct(
            f"{prefix}.depth + {suffix}.depth",
            f"{prefix}.words + {suffix}.words",
            lambda lane: f"{prefix}.hash{lane} + {self._shifted(suffix, lane, f'{prefix}.depth')}",
        )

    def quotient(self, new_prefix: str, old_prefix: str) -> Column:
        """Return the left factor that replaces ``old_prefix`` with ``new_prefix`` at the start of any sequence."""
        depth_delta = f"{new_prefix}.depth - {old_prefix}.depth"
        return self._struct(
            depth_delta,
            f"{new_prefix}.words - {old_prefix}.words",
            lambda lane: f"{new_prefix}.hash{lane} - {self._shifted(old_prefix, lane, depth_delta)}",
        )

    def with_running_product(
        self, df: DataFrame, factor: str, window: WindowSpec, name: str
    ) -> DataFrame:
        """Add the cumulative product of ``factor`` as ``name``, computed as a running sum of position-shifted hashes."""
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        with_offsets = df.withColumn(
            "_before",
            F.sum(f"{factor}.depth").over(running_window) - F.col(f"{factor}.depth"),
        )
        hashes = [
            (
                F.sum(F.expr(self._shifted(factor, lane, "_before"))).over(
                    running_window
                )
                % self.prime
            ).alias(f"hash{lane}")
            for lane in range(self.lanes)
        ]
        depth = F.col("_before") + F.col(f"{factor}.depth")
        words = F.sum(f"{factor}.words").over(running_window)
        return with_offsets.withColumn(
            name, F.struct(depth.alias("depth"), words.alias("words"), *hashes)
        ).drop("_before")
