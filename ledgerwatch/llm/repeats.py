"""Exact substring deduplication using a sparse suffix array ranked by prefix doubling.

Ranking every suffix would repeatedly shuffle about twenty bytes per byte of text. Instead:

1. Suffixes are sampled by winnowing (Schleimer, Wilkerson and Aiken, 2003). Sampling depends only on
   content, so equal substrings are sampled at the same offsets. A *phrase* spans from one sample to the next
   sample at least a minimum distance away, so every sampled suffix is a chain of phrases.
2. Sampled suffixes are ranked by their first phrase, then by pairs of ranks at offsets of 1, 2 and 4
   phrases. A suffix is discarded once it is unique (Dementiev et al., 2008), and is final once its rank covers
   its *core*: the range guaranteed to split into the same phrases wherever a full-length substring recurs.
3. Each full-length substring is assigned to its first sample and can only recur among suffixes of the same
   rank. The context on both sides of the core is compared within that rank, making the result byte-exact.

Phrases and contexts are compared by 64-bit hashes. Every grouping uses partial aggregation, so a passage
that appears in billions of documents does not cause task skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerwatch.llm.corpus import to_documents, bloom_filtered_join
from ledgerwatch.llm.tasks import Columns, map_texts, to_byte_strings
from ledgerwatch.llm.words import mix_hashes, sliding_window_argmin
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.membership import BloomFilter
from ledgerwatch.operators.sets import union_all
from ledgerwatch.storage import materialize, stored_result

_DOUBLING_ROUNDS = 3
_JUMP_BITS = 20
_SCAN_BYTES = 1 << 16

# A sample covers `strings` consecutive substrings starting at `first`, and is located `lead` bytes after `first`.
# Its core spans `phrases` phrases and `core` bytes. `context` is a hash of the range covered by all its substrings.
# `jumps` bit-packs, for each doubling round, the distance in samples to the second half of the rank pair.
_SAMPLE_SCHEMA = "doc_id long, first int, strings int, lead int, core int, phrases int, jumps long, context long, phrase long"
_EQUIVALENCE_CLASS_KEYS = ["rank", "phrases"]


def _hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    ranges = zip(starts.tolist(), ends.tolist())
    return np.array(
        [xxh3_64_intdigest(data[start:end]) for start, end in ranges], np.uint64
    ).view(np.int64)


@dataclass(frozen=True)
class _SuffixSampler:
    """Samples the suffixes that represent all substrings of ``length`` bytes."""

    length: int

    @property
    def window(self) -> int:
        return max(1, self.length // 4)

    @property
    def gram(self) -> int:
        return min(8, self.window)

    @property
    def reach(self) -> int:
        """Minimum distance between the first and last samples determined solely by a substring's own bytes."""
        return self.length - 2 * self.window - self.gram + 2

    def _choices(self, data: bytes) -> np.ndarray:
        """Return the position of the leftmost n-gram with the minimum hash in each window."""
        n_grams = len(data) - self.gram + 1
        grams = np.ndarray(n_grams, "<u8", data + bytes(8), strides=1) << np.uint64(
            64 - 8 * self.gram
        )
        return sliding_window_argmin(mix_hashes(grams), self.window)

    def _winnow(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the sampled positions and the first window start to select each. Long texts are scanned in chunks."""
        overlap = self.window + self.gram - 2
        positions = []
        window_starts = []
        for start in range(0, len(data) - overlap, _SCAN_BYTES):
            minimizers = (
                self._choices(data[start : start + _SCAN_BYTES + overlap]) + start
            )
            changes = np.flatnonzero(
                np.diff(minimizers, prepend=positions[-1] if positions else -1)
            )
            positions += minimizers[changes].tolist()
            window_starts += (changes + start).tolist()
        return np.array(positions), np.array(window_starts)

    def _samples(self, doc_id: int, data: bytes) -> np.ndarray:
        positions, window_starts = self._winnow(data)
        min_phrase_bytes = (self.reach >> _DOUBLING_ROUNDS) + 1
        next_indices = positions.searchsorted(positions + min_phrase_bytes)
        indices = np.flatnonzero(next_indices < len(positions))
        chains = [indices]
        for _ in range(1 << _DOUBLING_ROUNDS):
            chains.append(next_indices.take(chains[-1], mode="clip"))
        chains = np.array(chains)
        is_in_core = (
            positions.take(chains[:-1], mode="clip") + min_phrase_bytes
            <= positions[indices] + self.reach
        )
        n_phrases = (is_in_core & (chains[1:] < len(positions))).sum(0)
        jumps = sum(
            (
                chains[
                    np.clip(n_phrases - (1 << round_index), 0, 1 << round_index),
                    indices,
                ]
                - indices
            )
            << (round_index * _JUMP_BITS)
            for round_index in range(_DOUBLING_ROUNDS)
        )

        n_substrings = np.diff(np.minimum(window_starts, len(data) - self.length + 1))[
            indices
        ]
        starts = positions[indices]
        window_starts = window_starts[indices]
        extent = [
            window_starts,
            n_substrings,
            starts - window_starts,
            positions[chains[n_phrases, indices]] - starts,
            n_phrases,
            jumps,
        ]
        context_hashes = _hash_byte_ranges(
            data, window_starts, window_starts + n_substrings + self.length - 1
        )
        return np.array(
            [
                np.full(len(indices), doc_id),
                *extent,
                context_hashes,
                _hash_byte_ranges(data, starts, positions[chains[1]]),
            ]
        )

    def __call__(self, docs: pa.RecordBatch) -> Columns:
        texts = zip(docs["doc_id"].to_pylist(), to_byte_strings(docs["text"]))
        samples = [
            self._samples(doc_id, data)
            for doc_id, data in texts
            if len(data) >= self.length
        ]
        return np.hstack(samples) if samples else [[]] * len(_SAMPLE_SCHEMA.split(","))


def _rerank(
    suffixes: DataFrame, key_columns: list[str], *, mostly_alone: bool = False
) -> DataFrame:
    """Rank suffixes by the minimum position for their key, dropping those whose key is unique.

    Set ``mostly_alone`` when most keys are unique, to drop them with a Bloom filter before the shuffle.
    """
    ranks = (
        aggregate_by_key(
            suffixes, key_columns, rank="min(position)", last="max(position)"
        )
        .filter("rank < last")
        .drop("last")
    )
    if mostly_alone:
        ranks = materialize(ranks, "ranks")
        suffixes, _ = BloomFilter(ranks.select(*key_columns)).sift(suffixes)
    return join_lookup(suffixes, _hashed(ranks), key_columns).drop(*key_columns)


def _hashed(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting the wide side. A narrow lookup with unique keys partitions evenly."""
    return lookup.hint("shuffle_hash")


@stored_result
def _first_ranks(docs: DataFrame, length: int) -> DataFrame:
    # Ids are consecutive within a partition, so a document's phrase positions are too. Materializing keeps them stable.
    samples = map_texts(docs, _SuffixSampler(length), _SAMPLE_SCHEMA).withColumn(
        "position", F.monotonically_increasing_id()
    )
    return _rerank(materialize(samples, "samples"), ["phrase"], mostly_alone=True)


@stored_result
def _doubled_ranks(ranks: DataFrame, turn: int) -> DataFrame:
    """Extend ranks over ``2 ** turn`` phrases to cover twice as many. The halves overlap if the core is shorter."""
    heads = ranks.filter(f"phrases > {1 << turn}").withColumnRenamed("rank", "head")
    jump = f"shiftright(jumps, {turn * _JUMP_BITS}) & {(1 << _JUMP_BITS) - 1}"
    tails = ranks.selectExpr("position AS onward", "rank AS tail")
    pairs = heads.join(_hashed(tails), F.expr(f"position + ({jump}) = onward")).drop(
        "onward"
    )
    return _rerank(materialize(pairs, "pairs"), ["head", "tail"])


def _find_suffixes_with_shared_core(docs: DataFrame, length: int) -> DataFrame:
    rankings = accumulate(
        range(_DOUBLING_ROUNDS), _doubled_ranks, initial=_first_ranks(docs, length)
    )
    return union_all(
        ranks.filter(f"phrases <= {1 << round_index} AND strings > 0")
        for round_index, ranks in enumerate(rankings)
    )


def _find_ambiguous_suffixes(suffixes: DataFrame) -> DataFrame:
    """Return one representative suffix per context, for cores with at least one context that occurs only once."""
    representative_aggs = {
        name: f"min_by({name}, position)"
        for name in ("doc_id", "first", "strings", "lead", "core")
    }
    contexts = aggregate_by_key(
        suffixes,
        [*_EQUIVALENCE_CLASS_KEYS, "context"],
        copies="count(*)",
        position="min(position)",
        **representative_aggs,
    )
    contexts = materialize(contexts.drop("context"), "contexts")
    classes = aggregate_by_key(
        contexts, _EQUIVALENCE_CLASS_KEYS, contexts="count(*)", fewest="min(copies)"
    ).filter("fewest = 1")
    return join_lookup(
        contexts, _hashed(classes.drop("fewest")), _EQUIVALENCE_CLASS_KEYS
    )


def _with_context_bytes(suffixes: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Add ``around``: the bytes of a suffix's substrings before and after its core."""

    def extract_context(batch: pa.RecordBatch) -> Columns:
        texts = to_byte_strings(batch["text"])
        flat_suffixes = batch["suffixes"].flatten()
        extents = zip(
            *(
                flat_suffixes.field(name).to_pylist()
                for name in ("first", "lead", "core", "strings")
            )
        )
        doc_indices = np.repeat(
            np.arange(len(texts)), batch["suffixes"].value_lengths()
        )
        return flat_suffixes, [
            texts[doc_index][first : first + lead]
            + texts[doc_index][first + lead + core : first + n_substrings - 1 + length]
            for doc_index, (first, lead, core, n_substrings) in zip(
                doc_indices.tolist(), extents
            )
        ]

    suffixes_by_doc = suffixes.groupBy("doc_id").agg(
        F.collect_list(F.struct("*")).alias("suffixes")
    )
    schema = f"suffix {suffixes.schema.simpleString()}, around binary"
    return map_texts(
        docs.join(suffixes_by_doc, "doc_id"), extract_context, schema
    ).select("suffix.*", "around")


def _find_unique_strings(suffixes: DataFrame, length: int) -> DataFrame:
    """Return substrings that occur once, as their suffix's ``position`` and the ``offset`` from its first substring."""
    substrings = suffixes.selectExpr(
        "*", "explode(sequence(0, strings - 1)) AS offset"
    ).withColumn(
        "content",
        F.expr(
            f"xxhash64(lead - offset, substring(around, offset + 1, {length} - core))"
        ),
    )
    counts = aggregate_by_key(
        substrings,
        [*_EQUIVALENCE_CLASS_KEYS, "content"],
        copies="sum(copies)",
        position="min(position)",
        offset="min(offset)",
    )
    return counts.filter("copies = 1").select("position", "offset")


def _merge_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    is_run_start = F.coalesce(
        F.col("start") > F.lag("end").over(doc_window), F.lit(True)
    )
    runs = spans.withColumn("opens", is_run_start.cast("int")).withColumn(
        "run", F.sum("opens").over(doc_window)
    )
    runs = aggregate_by_key(runs, ["doc_id", "run"], start="min(start)", end="max(end)")
    return aggregate_by_key(
        runs, ["doc_id"], spans="sort_array(collect_list(struct(start, end)))"
    )


@stored_result
def _repeated_spans(docs: DataFrame, length: int, crowd: int) -> DataFrame:
    suffixes = _find_suffixes_with_shared_core(docs, length)
    ambiguous = materialize(
        _with_context_bytes(_find_ambiguous_suffixes(suffixes), docs, length),
        "disputed",
    )
    # Co-locate each small equivalence class before exploding it into substrings. Skewed ones are shuffled by substring.
    # Adaptive query execution cannot predict the growth from the explode, so the partition count is fixed.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small_classes = ambiguous.filter(f"contexts <= {crowd}").repartition(
        n_partitions, *_EQUIVALENCE_CLASS_KEYS
    )
    unique = _find_unique_strings(small_classes, length).union(
        _find_unique_strings(ambiguous.filter(f"contexts > {crowd}"), length)
    )
    unique = aggregate_by_key(unique, ["position"], unique="collect_list(offset)")
    offsets = "if(unique IS NULL, array(0, strings - 1), array_except(sequence(0, strings - 1), unique))"
    repeated = suffixes.join(unique, "position", "left").selectExpr(
        "doc_id", "first", f"{offsets} AS offsets"
    )
    spans = repeated.filter("size(offsets) > 0").selectExpr(
        "doc_id",
        "first + array_min(offsets) AS start",
        f"first + array_max(offsets) + {length} AS end",
    )
    return _merge_spans(spans)


def _remove_spans(docs: pa.RecordBatch) -> Columns:
    texts = to_byte_strings(docs["text"])
    deduplicated = []
    for data, spans in zip(texts, docs["spans"].to_pylist()):
        boundaries = [
            0,
            *(offset for span in spans for offset in (span["start"], span["end"])),
            len(data),
        ]
        deduplicated.append(
            b"".join(
                data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
    return docs["doc_id"], [len(data) for data in texts], docs["spans"], deduplicated


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, crowd: int = 1000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Substrings never cross
    document boundaries. Returns each document's ``doc_id``, ``n_bytes``, maximal removed ``spans`` (zero-based
    ``start``, exclusive ``end``) and ``kept`` bytes, which are binary because a span may end mid-character. Nothing
    is removed from null, empty or short texts. Rows with the same id are treated as one document, not as repeats.

    ``crowd`` is the skew threshold: a core with more distinct contexts than this is compared across multiple
    tasks. It does not affect the result.
    """
    if not 2 <= min_bytes < 1 << _JUMP_BITS:
        raise ValueError(f"min_bytes must be at least 2 and below {1 << _JUMP_BITS}.")
    docs = to_documents(docs)
    docs_with_spans = bloom_filtered_join(
        docs, _repeated_spans(docs, min_bytes, crowd), "left"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    return map_texts(
        docs_with_spans.withColumn("spans", F.expr("coalesce(spans, array())")),
        _remove_spans,
        schema,
    )
