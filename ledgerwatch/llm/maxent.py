"""A hashed maximum-entropy language model with a class-factored softmax (after Mikolov et al., 2011).

Words are binned by frequency into classes, the leaves of a tree with 16 branches per node. A word's
probability is the product of the branch probabilities on the path to its class, times its add-one smoothed
probability within the class. Each node is a softmax over the branches' log priors plus the weights of the
context's n-gram and skip-gram features, which are hashed into a fixed-size table. With all weights zero, this
is exactly the add-one unigram model, so a text's score is its unigram score plus the gain from context.

The vocabulary is counted in full and stays distributed. Only its most frequent words are broadcast; all
others share the last class, and their counts are fetched by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import to_documents
from ledgerwatch.llm.tasks import (
    Columns,
    lengths_to_offsets,
    to_list_array,
    map_batches,
    map_texts,
    pieces,
)
from ledgerwatch.llm.words import TokenizedTexts, mix_hashes
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.storage import materialize, stored_result

END = ""
BRANCHING_FACTOR = 16

_MAX_FREQUENT_WORD_LENGTH = 64
_MASKED_LOGIT = -1e4
_MINIBATCH_SIZE = 4096
_MAX_LOGIT = 80
_ONES = np.ones(BRANCHING_FACTOR, np.float32)
_SLOTS_PER_BLOCK = 1024


@dataclass(frozen=True)
class MaxEntConfig:
    """Hyperparameters of the language model.

    ``features`` lists the lookback distances of each feature type: bigram, trigram and two skip-grams by default.
    Each type has ``2 ** hash_bits`` slots, and the class tree has ``depth`` levels. At most ``frequent_words``
    words are broadcast. Training is one epoch, split into ``slices`` rounds with the tasks' weights averaged
    after each; each task gets about ``tokens_per_task`` tokens. The learning rate of a slot seen ``n`` times is
    ``1 / (damping + curvature * n)``.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    hash_bits: int = 16
    depth: int = 2
    frequent_words: int = 1 << 18
    slices: int = 3
    tokens_per_task: int = 4_000_000
    damping: float = 10.0
    curvature: float = 0.1


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words and append the ``END`` token."""
    words = TokenizedTexts.of(texts)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    return TokenizedTexts(
        vocabulary, codes, words.bounds + np.arange(len(words.bounds))
    )


@dataclass(frozen=True)
class WordClassTree:
    """The class tree of the frequent ``words``. ``counts`` and ``leaves`` have one extra entry for all other words.

    ``priors[level][node, branch]`` is the log of a branch's fraction of its node's probability mass.
    """

    words: pa.Array
    counts: np.ndarray
    leaves: np.ndarray
    priors: list[np.ndarray]

    @classmethod
    def binned(
        cls, frequent_words: pa.Table, total_mass: int, depth: int
    ) -> WordClassTree:
        """Bin words by descending frequency into classes of about equal mass. Very frequent words get their own."""
        frequent_words = frequent_words.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        counts = frequent_words["count"].to_numpy()
        num_classes = BRANCHING_FACTOR**depth
        cum_mass = lengths_to_offsets(counts + 1)
        starts = [0]
        for remaining in range(num_classes - 1, 1, -1):
            target = (
                cum_mass[starts[-1]] + (cum_mass[-1] - cum_mass[starts[-1]]) / remaining
            )
            starts.append(int(cum_mass.searchsorted(target)))
        leaves = np.append(
            np.searchsorted(starts, np.arange(len(counts)), "right") - 1,
            num_classes - 1,
        )
        mass = np.bincount(
            leaves, np.append(counts + 1, total_mass - cum_mass[-1]), num_classes
        )
        priors = []
        for _ in range(depth):
            branch_mass = mass.reshape(-1, BRANCHING_FACTOR)
            mass = branch_mass.sum(1)
            probs = branch_mass / np.maximum(mass, 1)[:, None]
            priors.append(
                np.log(
                    probs, out=np.full(probs.shape, _MASKED_LOGIT), where=probs > 0
                ).astype(np.float32)
            )
        words = frequent_words["word"].combine_chunks().cast(pa.large_string())
        return cls(words, np.append(counts, 0), leaves, priors[::-1])

    def entries(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return each token's index into ``counts`` and ``leaves``."""
        return (
            pc.index_in(tokens.vocabulary, self.words)
            .fill_null(len(self.words))
            .to_numpy()[tokens.codes]
        )


class _LevelBatch(NamedTuple):
    """The forward pass of one tree level for the minibatch at offset ``start``.

    ``right`` is the index of each token's target branch in the flattened ``odds``.
    """

    start: int
    slots: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    right: np.ndarray
    right_prior: np.ndarray


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add values to rows that may repeat. ``np.add.at`` is fast only in 1-D, so column pairs are added as complex64."""
    for column, increments in zip(
        table.view(np.complex64).T, values.view(np.complex64).T
    ):
        np.add.at(column, rows, increments)


@dataclass(frozen=True)
class Predictor:
    """Model parameters: ``weights[slot, branch]``, one cache line per slot, and per-slot update counts in ``seen``."""

    settings: MaxEntConfig
    classes: WordClassTree
    weights: np.ndarray
    seen: np.ndarray

    def _contexts(self, tokens: TokenizedTexts, start: int) -> np.ndarray:
        """Hash a minibatch's contexts per feature type and token. Positions before a text share one padding value."""
        positions = np.arange(start, min(start + _MINIBATCH_SIZE, len(tokens.codes)))
        text_offsets = positions - tokens.bounds[tokens.owners[positions]]
        contexts = np.zeros((len(self.settings.features), len(positions)), np.uint64)
        for feature, distances in enumerate(self.settings.features):
            for distance in distances:
                word_hashes = tokens.hashes.take(positions - distance, mode="clip") * (
                    text_offsets >= distance
                )
                contexts[feature] = mix_hashes(
                    contexts[feature] + word_hashes + np.uint64(1)
                )
        return contexts

    def _branchings(
        self, tokens: TokenizedTexts, leaves: np.ndarray
    ) -> Iterator[_LevelBatch]:
        bits = self.settings.hash_bits
        depth = self.settings.depth
        feature_offsets = np.arange(len(self.settings.features))[:, None] << bits
        for start in range(0, len(leaves), _MINIBATCH_SIZE):
            contexts = self._contexts(tokens, start)
            for level, priors in enumerate(self.classes.priors):
                paths = leaves[start : start + _MINIBATCH_SIZE] // BRANCHING_FACTOR ** (
                    depth - level - 1
                )
                nodes = paths // BRANCHING_FACTOR
                targets = paths + (np.arange(len(paths)) - nodes) * BRANCHING_FACTOR
                keys = mix_hashes(contexts + (nodes * depth + level).astype(np.uint64))
                slots = (keys >> np.uint64(64 - bits)).view(np.int64) + feature_offsets
                logits = priors.take(nodes, axis=0)
                for feature_slots in slots:
                    logits += self.weights.take(feature_slots, axis=0)
                odds = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, logits), logits)
                yield _LevelBatch(
                    start, slots, odds, odds @ _ONES, targets, priors.take(paths)
                )

    def gains(self, tokens: TokenizedTexts, word_indices: np.ndarray) -> np.ndarray:
        """Return the log10 ratio of each token's probability in context to its unigram probability."""
        gains = np.zeros(len(word_indices))
        for start, _, odds, totals, targets, prior in self._branchings(
            tokens, self.classes.leaves[word_indices]
        ):
            gains[start : start + _MINIBATCH_SIZE] += (
                np.log(odds.take(targets)) - np.log(totals) - prior
            )
        return gains / math.log(10)

    def descend(self, tokens: TokenizedTexts) -> None:
        """Take one sparse gradient step on the log loss of each minibatch."""
        leaves = self.classes.leaves[self.classes.entries(tokens)]
        for _, slots, odds, totals, targets, _ in self._branchings(tokens, leaves):
            gradient = odds / totals[:, None]
            gradient.ravel()[targets] -= 1
            np.add.at(self.seen, slots.ravel(), 1.0)
            steps = (
                -1
                / (self.settings.damping + self.settings.curvature * self.seen[slots])
            ).astype(np.float32)
            for feature_slots, feature_steps in zip(slots, steps):
                _scatter_add_rows(
                    self.weights, feature_slots, gradient * feature_steps[:, None]
                )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``counts`` has every training ``word`` with its ``count``. ``tokens`` is the total token count, and
    ``distinct`` is the vocabulary size.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    predictor: Predictor


@stored_result
def _word_counts(docs: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        tokens = _tokenize(batch["text"])
        return tokens.vocabulary, np.bincount(tokens.codes)

    return aggregate_by_key(
        map_texts(docs, count_batch, "word string, count long"),
        ["word"],
        count="sum(count)",
    )


def _select_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` most frequent words. The cutoff comes from a histogram of a few hundred frequency bands."""
    banded = counts.filter(
        f"octet_length(word) <= {_MAX_FREQUENT_WORD_LENGTH}"
    ).withColumn("band", F.expr("int(8 * log2(count))"))
    min_band, total_words = math.inf, 0
    for band, num_words in sorted(
        banded.groupBy("band").agg(F.count("*")).collect(), reverse=True
    ):
        if (total_words := total_words + num_words) <= limit:
            min_band = band
    return banded.filter(F.col("band") >= min_band).select("word", "count").toArrow()


def _sum_by_block(updates: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` and compute a streaming sum of each ``block``'s arrays within each partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(batch["block"].to_pylist(), batch["values"]):
                sums[block] = sums.get(block, 0.0) + np.frombuffer(
                    values.as_py(), np.float32
                ).astype(np.float64)
        yield list(sums), [
            total.astype(np.float32).tobytes() for total in sums.values()
        ]

    return map_batches(
        updates.repartition(*keys), sum_partition, "block int, values binary"
    )


def _run_training_round(
    predictor: Predictor, docs: DataFrame, num_tasks: int
) -> Predictor:
    """Run SGD in every task from the same weights, then average the deltas, weighted by per-slot update counts."""
    predictor_bc = docs.sparkSession.sparkContext.broadcast(predictor)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        initial = predictor_bc.value
        # Unlike a plain copy of an unpickled array, these copies take the fast path of np.add.at.
        local = replace(
            initial,
            weights=initial.weights.astype(np.float32),
            seen=initial.seen.astype(np.float64),
        )
        for batch in pieces(batches):
            local.descend(_tokenize(batch["text"]))
        slot_counts = (local.seen - initial.seen).astype(np.float32)
        update = np.column_stack(
            [(local.weights - initial.weights) * slot_counts[:, None], slot_counts]
        )
        blocks = [
            start
            for start in range(0, len(slot_counts), _SLOTS_PER_BLOCK)
            if slot_counts[start : start + _SLOTS_PER_BLOCK].any()
        ]
        yield blocks, [
            update[start : start + _SLOTS_PER_BLOCK].tobytes() for start in blocks
        ]

    updates = map_batches(
        docs.coalesce(num_tasks), train_partition, "block int, values binary"
    )
    if num_tasks > 1000:
        updates = _sum_by_block(
            updates.withColumn("team", F.spark_partition_id() % math.isqrt(num_tasks)),
            "block",
            "team",
        )
    weights = predictor.weights.copy()
    slot_counts = predictor.seen.copy()
    for start, values in _sum_by_block(updates, "block").collect():
        total = np.frombuffer(values, np.float32).reshape(-1, BRANCHING_FACTOR + 1)
        weights[start : start + _SLOTS_PER_BLOCK] += total[:, :-1] / np.maximum(
            total[:, -1:], 1
        )
        slot_counts[start : start + _SLOTS_PER_BLOCK] += total[:, -1] / num_tasks
    predictor_bc.destroy()
    return replace(predictor, weights=weights, seen=slot_counts)


def train_language_model(
    docs: DataFrame, config: MaxEntConfig = MaxEntConfig()
) -> LanguageModel:
    """Train on every token of every document: its words, split on whitespace with A-Z lower-cased, plus ``END``.

    A null or empty text consists of ``END`` only, and rows are deduplicated by id. A model trained on no
    documents gives every text the score 0.
    """
    docs = to_documents(docs)
    counts = _word_counts(docs)
    num_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    classes = WordClassTree.binned(
        _select_frequent_words(counts, config.frequent_words),
        num_tokens + vocab_size + 1,
        config.depth,
    )
    num_slots = len(config.features) << config.hash_bits
    predictor = Predictor(
        config,
        classes,
        np.zeros((num_slots, BRANCHING_FACTOR), np.float32),
        np.zeros(num_slots),
    )
    num_tasks = math.ceil(num_tokens / config.slices / config.tokens_per_task)
    for round_index in range(config.slices if num_tokens else 0):
        round_docs = docs.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(config.slices)) == round_index
        )
        predictor = _run_training_round(predictor, round_docs, num_tasks)
    return LanguageModel(counts, num_tokens, vocab_size, predictor)


@stored_result
def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's log10 probability under the model (``score``) and add-one unigrams (``base_score``).

    Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``perplexity``. All
    out-of-vocabulary words count as the same word. A null or empty text consists of ``END`` only, a very long
    one is scored in minibatches without truncation, and rows are deduplicated by id.
    """
    predictor_bc = docs.sparkSession.sparkContext.broadcast(model.predictor)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        predictor = predictor_bc.value
        tokens = _tokenize(batch["text"])
        word_indices = predictor.classes.entries(tokens)
        counts = predictor.classes.counts[word_indices]
        rare_words = to_list_array(
            tokens.vocabulary.take(tokens.codes[counts == 0]),
            lengths_to_offsets(counts == 0)[tokens.bounds],
        )
        sums = tokens.totals(np.log10(counts + 1)), tokens.totals(
            predictor.gains(tokens, word_indices)
        )
        return batch["doc_id"], tokens.lengths, *sums, rare_words

    schema = (
        "doc_id long, n_tokens long, log_counts double, gain double, rare array<string>"
    )
    partial_scores = materialize(
        map_texts(to_documents(docs), score_batch, schema), "scores"
    )
    predictor_bc.destroy()
    rare_counts = join_lookup(
        partial_scores.selectExpr("doc_id", "explode(rare) AS word"),
        model.counts,
        ["word"],
    )
    rare_counts = aggregate_by_key(
        rare_counts,
        ["doc_id"],
        rare_known="count(*)",
        rare_log_counts="sum(log10(count + 1))",
    )
    log_mass = f"log10({model.tokens + model.distinct + 1})"
    return (
        partial_scores.withColumn("n_frequent", F.expr("n_tokens - size(rare)"))
        .join(rare_counts, "doc_id", "left")
        .withColumn("n_known", F.expr("n_frequent + coalesce(rare_known, 0)"))
        .withColumn(
            "base_score",
            F.expr(
                f"log_counts + coalesce(rare_log_counts, 0) - n_tokens * {log_mass}"
            ),
        )
        .selectExpr(
            "doc_id", "n_tokens", "n_known", "base_score", "base_score + gain AS score"
        )
        .withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
    )
