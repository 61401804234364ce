"""Vectorized word tokenization and shingling for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerwatch.llm.tasks import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    to_byte_strings,
)

# Byte translation tables that lowercase A-Z. With the first, only whitespace separates words; with the second,
# every non-alphanumeric ASCII character does.
WHITESPACE_BYTE_MAP = np.frombuffer(bytes(range(256)).lower(), np.uint8)
ALPHANUMERIC_BYTE_MAP = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalnum() else 0x20
        for byte in WHITESPACE_BYTE_MAP
    ],
    np.uint8,
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def alphanumeric_words(text: Column | str) -> Column:
    """Return a Spark expression that splits text into the same words as ``ALPHANUMERIC_BYTE_MAP``."""
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values, so that combining hashes by addition is order-sensitive."""
    values = values * _GOLDEN_RATIO
    return values ^ (values >> np.uint64(32))


def sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window. Ties go to the first."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _POSITION_MASK).view(np.int64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` consists of the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_map: np.ndarray = WHITESPACE_BYTE_MAP
    ) -> TokenizedTexts:
        data, offsets = flatten_bytes(texts)
        words = pc.ascii_split_whitespace(unflatten_bytes(byte_map[data], offsets))
        non_empty = pc.binary_length(words.values).to_numpy() > 0
        encoded = words.values.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(non_empty)[words.offsets.to_numpy()],
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, deterministic across tasks."""
        return np.fromiter(
            map(xxh3_64_intdigest, to_byte_strings(self.vocabulary)), np.uint64
        )[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return np.bincount(self.owners, values, len(self.lengths))

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the sorted distinct hashes of each text's ``width``-word shingles. A shorter text is one shingle."""
        shingles, words_left = self.hashes.copy(), np.repeat(
            self.bounds[1:], self.lengths
        ) - np.arange(len(self.codes))
        for offset in range(1, width):
            extended = mix_hashes(shingles[:-offset]) + self.hashes[offset:]
            np.copyto(shingles[:-offset], extended, where=words_left[:-offset] > offset)
        shingles = shingles.view(np.int64)
        return [
            _deduplicate_sorted(
                shingles[start : max(end - width + 1, min(start + 1, end))]
            )
            for start, end in pairwise(self.bounds.tolist())
        ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))
