"""Toxicity scoring of deobfuscated text.

A lexicon is learned from labelled examples: the words and stems that are significantly overrepresented in toxic
texts. Logistic regression then maps the total weight and the density of those terms to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import to_documents, join_ids, labelled_sample
from ledgerwatch.llm.deobfuscation import (
    Decoder,
    build_character_model,
    count_character_ngrams,
)
from ledgerwatch.llm.logistic import fit_logistic, sigmoid
from ledgerwatch.llm.near_copies import shingle_sets
from ledgerwatch.llm.tasks import Columns, map_batches, map_texts, pieces
from ledgerwatch.llm.words import ALPHANUMERIC_BYTE_MAP, TokenizedTexts
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.storage import materialize, scratch_scope

_STEM_LENGTHS = (4, 6)
_MAX_TERM_LENGTH = 40
_MIN_RATE_RATIO = 30
_SKETCH_SIZE = 15


def _iter_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems for each stem length. Stems are suffixed with an asterisk."""
    words = vocabulary.cast(pa.string())
    yield words
    for length in _STEM_LENGTHS:
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )


@dataclass(frozen=True)
class Lexicon:
    """Words and stems, each weighted by the fraction of documents containing it that are toxic."""

    terms: pa.Array
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return features per text: an intercept, and log1p of the toxic term weight in total and per 100 words."""
        words = TokenizedTexts.of(texts, ALPHANUMERIC_BYTE_MAP)
        weights = np.append(self.weights, 0.0)
        indices = [
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            for terms in _iter_terms(words.vocabulary)
        ]
        total_weights = words.totals(weights[np.array(indices)].max(0)[words.codes])
        densities = 100 * total_weights / np.maximum(words.lengths, 1)
        return np.column_stack(
            [np.ones(len(texts)), np.log1p(total_weights), np.log1p(densities)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    characters: list[np.ndarray]
    lexicon: Lexicon
    coefficients: np.ndarray

    def chances(self, restored_texts: pa.Array) -> np.ndarray:
        return sigmoid(self.lexicon.evidence(restored_texts) @ self.coefficients)


def _sanitize_utf8(docs: DataFrame) -> DataFrame:
    return to_documents(docs).withColumn("text", F.make_valid_utf8("text"))


def _restore_examples(examples: DataFrame, char_model: list[np.ndarray]) -> DataFrame:
    def deobfuscate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        decoder = Decoder(char_model)
        for batch in pieces(batches):
            yield batch["doc_id"], batch["label"], decoder.restore(batch["text"])

    return materialize(
        map_batches(examples, deobfuscate, "doc_id long, label int, text string"),
        "examples",
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep about one example per label from each near-duplicate cluster, so its rare words do not all look toxic.

    An example is kept if, within its label, it has the smallest id for most of the shingle hashes in its bottom-k sketch.
    """
    sketches = shingle_sets(examples, 5).selectExpr(
        "doc_id", f"slice(shingles, 1, {_SKETCH_SIZE}) AS sketch"
    )
    doc_shingles = sketches.join(
        examples.select("doc_id", "label"), "doc_id"
    ).selectExpr(
        "struct(doc_id, size(sketch) AS size) AS holder",
        "label",
        "explode_outer(sketch) AS shingle",
    )
    first_seen_counts = (
        aggregate_by_key(doc_shingles, ["label", "shingle"], holder="min(holder)")
        .groupBy("holder")
        .count()
    )
    retained_ids = first_seen_counts.filter("2 * count > holder.size").select(
        "holder.doc_id"
    )
    return join_ids(examples, materialize(retained_ids, "independent"), "inner")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in pieces(batches):
        words = TokenizedTexts.of(batch["text"], ALPHANUMERIC_BYTE_MAP)
        labels = batch["label"].to_numpy()
        for terms in _iter_terms(words.vocabulary):
            encoded = terms.dictionary_encode()
            codes, num_terms = encoded.indices.to_numpy()[words.codes].astype(
                np.int64
            ), len(encoded.dictionary)
            term_doc_pairs, term_freqs = np.unique(
                codes * len(labels) + words.owners, return_counts=True
            )
            term_ids, is_toxic = (
                term_doc_pairs // len(labels),
                labels[term_doc_pairs % len(labels)],
            )
            counts = (
                is_toxic,
                1 - is_toxic,
                is_toxic * term_freqs,
                (1 - is_toxic) * term_freqs,
            )
            yield encoded.dictionary, *(
                np.bincount(term_ids, values, num_terms).astype(np.int64)
                for values in counts
            )


def _fit_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Select the terms whose log-likelihood ratio exceeds the log of the number of terms tested."""
    count_cols = ("toxic", "clean", "toxic_uses", "clean_uses")
    counts = map_batches(
        examples,
        _count_terms,
        ", ".join(["term string", *(f"{name} long" for name in count_cols)]),
    )
    counts = materialize(
        aggregate_by_key(
            counts, ["term"], **{name: f"sum({name})" for name in count_cols}
        ),
        "terms",
    )
    base_rate = examples.agg(F.avg("label")).first()[0]
    totals = counts.selectExpr(
        "count_if(toxic > 1)", "sum(toxic_uses)", "sum(clean_uses)"
    )
    num_tested, toxic_occurrences, clean_occurrences = totals.first()
    if not num_tested or not clean_occurrences:
        return Lexicon(pa.array([], pa.string()), np.zeros(0))
    precision = "toxic / (toxic + clean)"
    llr = f"toxic * ln({precision} / {base_rate}) + if(clean = 0, 0, clean * ln((1 - {precision}) / {1 - base_rate}))"
    top_terms = (
        counts.filter(
            f"length(term) <= {_MAX_TERM_LENGTH} AND {precision} > {base_rate}"
        )
        .filter(
            f"toxic_uses / {toxic_occurrences} >= {_MIN_RATE_RATIO} * clean_uses / {clean_occurrences}"
        )
        .selectExpr(
            "term", "toxic / (toxic + clean + 1) AS weight", f"{llr} AS surprise"
        )
        .filter(F.col("surprise") > math.log(num_tested))
        .orderBy(F.desc("surprise"), "term")
        .limit(max_terms)
        .toArrow()
    )
    return Lexicon(
        top_terms["term"].combine_chunks().cast(pa.string()),
        top_terms["weight"].to_numpy(),
    )


def _calibrate(examples: DataFrame, lexicon: Lexicon) -> np.ndarray:
    def extract_features(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            batch["label"],
            *np.ascontiguousarray(lexicon.evidence(batch["text"]).T),
        )

    schema = "doc_id long, label int, constant double, amount double, density double"
    feature_table = (
        map_texts(examples, extract_features, schema).toArrow().sort_by("doc_id")
    )
    features = np.column_stack(
        [column.to_numpy() for column in feature_table.columns[2:]]
    )
    return fit_logistic(features, feature_table["label"].to_numpy(), ridge=0.1)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_examples: int = 30_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Fit a character model on all documents, and learn up to ``max_terms`` terms from ``max_examples`` labelled ones.

    Null and conflicting labels are ignored. If only one class is present, every text scores close to that label.
    With no labels, every text scores 0.5.
    """
    with scratch_scope(docs.sparkSession):
        docs = _sanitize_utf8(docs)
        char_model = build_character_model(count_character_ngrams(docs))
        sample = labelled_sample(labels, label_column, docs, max_examples)
        examples = _drop_near_duplicates(
            _restore_examples(join_ids(docs, sample, "inner"), char_model)
        )
        lexicon = _fit_lexicon(examples, max_terms)
        return ToxicityModel(char_model, lexicon, _calibrate(examples, lexicon))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = 0.7
) -> DataFrame:
    """Return each document's ``doc_id``, ``restored`` text, ``score`` in [0, 1] and ``predicted`` label.

    ``predicted`` is 1 if the score is at least ``cutoff``. Whole texts are deobfuscated and scored in one pass,
    without a shuffle. Null or empty text scores the same as any text without toxic words, and rows with the
    same id count as one document.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        decoder = Decoder(broadcast_model.value.characters)
        for batch in pieces(batches):
            restored_texts = decoder.restore(batch["text"])
            yield batch["doc_id"], restored_texts, broadcast_model.value.chances(
                restored_texts
            )

    scores = map_batches(
        _sanitize_utf8(docs),
        score_partition,
        "doc_id long, restored string, score double",
    )
    return scores.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))
