"""Semi and anti joins against sets too large to broadcast, using a Bloom filter to shuffle only possible matches."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.storage import materialize, create_scratch_folder, write_and_read_back

BITS_PER_MEMBER = 16
MAX_BLOCKS = 1 << 20
"""Caps the filter at 64 MB. The false positive rate is 1 in 1,000 up to 33 million members, 1 in 7 at 100 million."""

_WORD_COLUMNS = [f"_word{index}" for index in range(8)]


class BloomFilter:
    """A split-block Bloom filter (Putze, Sanders and Singler, 2007), stored as a DataFrame of blocks.

    Each member sets one bit in each of the eight words of one block. Blocks are built by partial aggregation and
    probed with a broadcast join whose size is bounded by ``max_blocks``, regardless of the number of members.
    """

    def __init__(self, members: DataFrame, max_blocks: int = MAX_BLOCKS):
        self._size = min(
            members.count() * BITS_PER_MEMBER // (64 * len(_WORD_COLUMNS)) + 1,
            max_blocks,
        )
        self._keys = ", ".join(
            f"try_cast({name} AS {dtype})" for name, dtype in members.dtypes
        )
        word_aggs = {word: f"bit_or({self._bit(word)})" for word in _WORD_COLUMNS}
        self.blocks = materialize(
            aggregate_by_key(self._hashed(members), ["_block"], **word_aggs),
            "bloom_filter",
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        block_expr = f"pmod(hash({self._keys}), {self._size}) AS _block"
        return df.selectExpr("*", block_expr, f"xxhash64({self._keys}) AS _bits")

    @staticmethod
    def _bit(word: str) -> str:
        return f"shiftleft(1L, int(shiftright(_bits, {6 * _WORD_COLUMNS.index(word)}) & 63))"

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible members and definite non-members."""
        probed = self._hashed(df).join(F.broadcast(self.blocks), "_block", "left")
        all_bits_set = F.expr(
            " AND ".join(
                f"coalesce({word}, 0) & {self._bit(word)} <> 0"
                for word in _WORD_COLUMNS
            )
        )
        return probed.filter(all_bits_set).select(*df.columns), probed.filter(
            ~all_bits_set
        ).select(*df.columns)


class MemberSet:
    """A materialized set for filtering large tables by ``keys`` (all columns by default). Null keys never match.

    A set within the broadcast threshold is joined directly. For larger sets, a Bloom filter first rules out
    nearly all non-matching rows.
    """

    def __init__(self, members: DataFrame, scratch_name: str, keys: Sequence[str] = ()):
        spark = members.sparkSession
        folder = create_scratch_folder(spark, scratch_name)
        self.members = write_and_read_back(folder, members)
        self._keys = list(keys or members.columns)
        self._is_small = folder.size() <= spark._jconf.autoBroadcastJoinThreshold()

    @cached_property
    def bloom_filter(self) -> BloomFilter:
        return BloomFilter(self.members.select(*self._keys))

    def by(self, *keys: str) -> MemberSet:
        """Return a copy that reuses the materialized rows with different join keys."""
        rekeyed = copy(self)
        rekeyed._keys = list(keys)
        vars(rekeyed).pop("bloom_filter", None)
        return rekeyed

    def _exactly(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self.members, self._keys, how)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter to a superset of the matching rows, for callers that perform the exact join themselves."""
        return df if self._is_small else self.bloom_filter.sift(df)[0]

    def keep(self, df: DataFrame) -> DataFrame:
        return self._exactly(self.narrow(df), "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Drop rows whose keys are in the set. Scanning twice is far cheaper than shuffling the non-matching majority.

        The Bloom filter's few false positives are rebalanced to avoid writing many small files.
        """
        if self._is_small:
            return self._exactly(df, "left_anti")
        candidates, non_members = self.bloom_filter.sift(df)
        return (
            self._exactly(candidates, "left_anti")
            .hint("rebalance")
            .unionByName(non_members)
        )
