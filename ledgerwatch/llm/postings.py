"""A positional inverted index of a corpus, for exact phrase and proximity search.

As in search engines, the index is partitioned by document: a *segment* covers a few megabytes of text, numbers
its words from 0 and has one sorted posting list per term, so frequent terms cause no partition skew. A search
reads only the posting lists of its query terms, and intersects them segment by segment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import to_documents
from ledgerwatch.llm.tasks import (
    Columns,
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    pieces,
)
from ledgerwatch.llm.words import ALPHANUMERIC_BYTE_MAP, TokenizedTexts
from ledgerwatch.storage import materialize

# A row is either a term's posting list, as 32-bit positions, or a document's offset and length in its segment.
_ENTRY_SCHEMA = (
    "segment long, term string, positions binary, doc_id long, first long, n_words long"
)
_MATCH_SCHEMA = "doc_id long, phrase_id long, start long, end long"
_POSITION_DTYPE = np.dtype("<u4")
_MAX_CANDIDATES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class PositionalIndex:
    """An index backed by the table ``entries``. Save that table to reuse the index for later benchmarks."""

    entries: DataFrame

    @property
    def documents(self) -> DataFrame:
        """``doc_id`` and ``n_words`` of every indexed document."""
        return self.entries.filter("term IS NULL").select("doc_id", "n_words")


def build_index(docs: DataFrame, segment_bytes: int = 4 << 20) -> PositionalIndex:
    """Build and materialize an index of all words: runs of letters, digits and non-ASCII, with A-Z lower-cased.

    A null or empty text has no words, a long one is never split or truncated, and rows are deduplicated by id.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in pieces(batches, segment_bytes):
            words = TokenizedTexts.of(batch["text"], ALPHANUMERIC_BYTE_MAP)
            segment_id = batch["doc_id"][0].as_py()
            positions = np.sort(
                words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
            ).astype(_POSITION_DTYPE)
            postings = unflatten_bytes(
                positions.view(np.uint8),
                lengths_to_offsets(np.bincount(words.codes)) * _POSITION_DTYPE.itemsize,
            )
            nulls = pa.nulls(len(postings))
            yield np.full(
                len(nulls), segment_id
            ), words.vocabulary, postings, nulls, nulls, nulls
            nulls = pa.nulls(batch.num_rows)
            yield np.full(len(nulls), segment_id), nulls, nulls, batch[
                "doc_id"
            ], words.bounds[:-1], words.lengths

    return PositionalIndex(
        materialize(
            map_batches(to_documents(docs), index_partition, _ENTRY_SCHEMA), "postings"
        )
    )


@dataclass(frozen=True)
class _EncodedPhrases:
    ids: np.ndarray
    words: TokenizedTexts

    @classmethod
    def of(cls, table: pa.Table) -> _EncodedPhrases:
        terms = table["terms"].combine_chunks()
        encoded = terms.flatten().dictionary_encode()
        words = TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(terms.value_lengths().to_numpy()),
        )
        return cls(table["phrase_id"].to_numpy(), words)


class _SegmentSearch:
    """Search one segment for a block of phrases. Posting lists are concatenated as sorted (list, position) keys."""

    def __init__(self, entries: pa.Table, phrases: _EncodedPhrases, slop: int) -> None:
        docs = entries.filter(pc.is_null(entries["term"])).sort_by(
            [("first", "ascending"), ("n_words", "ascending")]
        )
        self._doc_ids, self._firsts, self._sizes = (
            docs[name].to_numpy() for name in ("doc_id", "first", "n_words")
        )
        postings = entries.filter(pc.is_valid(entries["term"]))
        data, offsets = flatten_bytes(postings["positions"].combine_chunks())
        self._bounds = np.append(offsets, offsets[-1]) // _POSITION_DTYPE.itemsize
        counts = np.diff(self._bounds)
        keys = np.repeat(np.arange(len(counts)), counts) << 32 | data.view(
            _POSITION_DTYPE
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max)

        self._phrases = phrases
        self._slop = slop
        words = phrases.words
        list_indices = (
            pc.index_in(words.vocabulary, postings["term"])
            .fill_null(postings.num_rows)
            .to_numpy()
        )
        self._lists = list_indices.astype(np.int64)[words.codes]
        self._by_rarity = np.lexsort((counts[self._lists], words.owners))
        self._leads = counts[self._lists[self._by_rarity[words.bounds[:-1]]]]

    def matches(self) -> Iterator[Columns]:
        candidate_phrases = np.flatnonzero(self._leads)
        batch_ids = (
            np.cumsum(self._leads[candidate_phrases] * (self._slop + 1))
            // _MAX_CANDIDATES_PER_BATCH
        )
        for phrase_batch in np.split(
            candidate_phrases, np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            phrases, starts = self._intersected(*self._candidates(phrase_batch))
            yield self._located(phrases, starts, self._ends(phrases, starts))

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or a sentinel beyond the segment if none."""
        base_keys = self._lists[terms] << 32
        return np.minimum(
            self._keys[self._keys.searchsorted(base_keys + positions)] - base_keys,
            1 << 32,
        )

    def _candidates(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (phrase, start) pairs from the posting list of each phrase's rarest term."""
        first_terms = self._phrases.words.bounds[phrases]
        counts = self._leads[phrases]
        rarest_terms = self._by_rarity[first_terms]
        key_indices = np.repeat(
            self._bounds[self._lists[rarest_terms]] - lengths_to_offsets(counts)[:-1],
            counts,
        ) + np.arange(counts.sum())
        starts = (self._keys[key_indices] & 0xFFFFFFFF) - np.repeat(
            rarest_terms - first_terms, counts
        )
        starts = starts[:, None] - np.arange(self._slop + 1)
        pairs = np.unique(
            (np.repeat(phrases, counts)[:, None] << 32 | starts)[starts >= 0]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _intersected(
        self, phrases: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the starts at which every term, checked rarest first, occurs at its offset or within the slop after it."""
        words = self._phrases.words
        for rank in range(words.lengths[phrases].max(initial=0)):
            first_terms = words.bounds[phrases]
            terms = self._by_rarity[
                first_terms + np.minimum(rank, words.lengths[phrases] - 1)
            ]
            expected_positions = starts + terms - first_terms
            is_match = self._next(
                terms, expected_positions
            ) <= expected_positions + self._slop * (terms > first_terms)
            phrases = phrases[is_match]
            starts = starts[is_match]
        return phrases, starts

    def _ends(self, phrases: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each match's end position, greedily taking the earliest occurrence of every term."""
        first_terms = self._phrases.words.bounds[phrases]
        lengths = self._phrases.words.lengths[phrases]
        if not self._slop:
            return starts + lengths
        ends = starts + 1
        for offset in range(1, lengths.max(initial=0)):
            has_term = lengths > offset
            ends[has_term] = (
                self._next(first_terms[has_term] + offset, ends[has_term]) + 1
            )
        return ends

    def _located(
        self, phrases: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Columns:
        doc_indices = self._firsts.searchsorted(starts, "right") - 1
        starts = starts - self._firsts[doc_indices]
        ends = ends - self._firsts[doc_indices]
        is_valid = (ends <= self._sizes[doc_indices]) & (
            ends - starts <= self._phrases.words.lengths[phrases] + self._slop
        )
        return (
            self._doc_ids[doc_indices[is_valid]],
            self._phrases.ids[phrases[is_valid]],
            starts[is_valid],
            ends[is_valid],
        )


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    def split_by_segment() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch["segment"].to_numpy())) + 1
            yield from (
                batch.slice(start, end - start)
                for start, end in pairwise([0, *boundaries, batch.num_rows])
            )

    for _, segment_batches in groupby(
        split_by_segment(), lambda batch: batch["segment"][0].as_py()
    ):
        yield pa.Table.from_batches(list(segment_batches))


def _search_block(index: PositionalIndex, block: DataFrame, slop: int) -> DataFrame:
    phrases_bc = block.sparkSession.sparkContext.broadcast(
        _EncodedPhrases.of(block.toArrow())
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entries in _iter_segments(batches):
            yield from _SegmentSearch(entries, phrases_bc.value, slop).matches()

    query_terms = (
        block.selectExpr("explode(terms) AS term")
        .distinct()
        .withColumn("wanted", F.lit(True))
    )
    filtered_entries = (
        index.entries.join(F.broadcast(query_terms), "term", "left")
        .filter("wanted OR term IS NULL")
        .drop("wanted")
    )
    segments = filtered_entries.repartition("segment").sortWithinPartitions("segment")
    matches = materialize(
        map_batches(segments, search_partition, _MATCH_SCHEMA), "matches"
    )
    phrases_bc.destroy()
    return matches


def search_phrases(
    index: PositionalIndex,
    phrases: DataFrame,
    slop: int = 0,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Find every occurrence of a phrase's ``terms`` in order, with at most ``slop`` other words between them.

    Phrases are rows of ``phrase_id`` and ``terms``; one without terms matches nothing. Matches are ``doc_id``,
    ``phrase_id``, ``start`` and ``end`` (exclusive), as zero-based word offsets. They may overlap and never cross
    documents. Phrases are broadcast in blocks of about ``block_bytes``, so there may be any number of them.
    """
    valid_phrases = phrases.selectExpr(
        "bigint(phrase_id) AS phrase_id", "array_compact(terms) AS terms"
    )
    valid_phrases = materialize(
        valid_phrases.filter("phrase_id IS NOT NULL AND size(terms) > 0"), "phrases"
    )
    total_bytes = valid_phrases.selectExpr(
        "sum(8 * size(terms) + octet_length(array_join(terms, '')))"
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_id = F.pmod(F.xxhash64("phrase_id", "terms"), F.lit(num_blocks))
    return reduce(
        DataFrame.union,
        [
            _search_block(index, valid_phrases.filter(block_id == i), slop)
            for i in range(num_blocks)
        ],
    )
