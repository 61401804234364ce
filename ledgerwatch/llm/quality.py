"""Document quality scoring with a Bradley-Terry model trained on preference pairs.

A document's *strength* is a weighted sum of its text features. The probability that one document is
preferred over another is the logistic function of their difference in strength. Pairs only determine
relative strength, so the quality threshold is a quantile of the strengths across the corpus.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import (
    to_documents,
    bounded_sample,
    join_ids,
    labelled_sample,
)
from ledgerwatch.llm.logistic import fit_logistic
from ledgerwatch.llm.tasks import Columns, flatten_bytes, map_texts
from ledgerwatch.llm.words import TokenizedTexts
from ledgerwatch.storage import materialize, stored_result

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_ends": "\n",
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "brackets": "()<>[]{}",
    "separators": "/\\_|",
    "symbols": "#$%&*+=@^~",
}
_WORD_RATIO_FEATURES = (
    "short_words",
    "long_words",
    "letterless_words",
    "stutters",
    "repeated_words",
    "repeated_triples",
)
FEATURES = (*_CHARACTER_CLASSES, *_WORD_RATIO_FEATURES, "word_length", "length")

# Strengths are clipped to this magnitude and binned in steps of 1/100, which bounds the histogram size.
_MAX_STRENGTH = 100
_HISTOGRAM_BINS_PER_UNIT = 100


def _extract_batch_features(batch: pa.RecordBatch) -> Columns:
    (data, offsets), words = flatten_bytes(batch["text"]), TokenizedTexts.of(
        batch["text"]
    )
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(words.lengths, 1)
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    ratios = [
        histograms[:, list(chars.encode())].sum(1) / n_bytes
        for chars in _CHARACTER_CLASSES.values()
    ]

    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    is_non_alpha = pc.match_substring_regex(
        words.vocabulary, r"^[\x00-\x60\x7B-\x7F]+$"
    ).to_numpy(zero_copy_only=False)
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    ratios += [
        words.totals(mask) / n_words
        for mask in (
            word_lengths <= 3,
            word_lengths > 20,
            is_non_alpha[words.codes],
            repeats_previous,
        )
    ]
    for width in (1, 3):
        n_distinct = np.array([len(shingles) for shingles in words.shingle_sets(width)])
        ratios.append(np.maximum(words.lengths - width + 1 - n_distinct, 0) / n_words)
    return (
        batch["doc_id"],
        *np.sqrt(ratios),
        np.log1p(words.totals(word_lengths) / n_words),
        np.log1p(words.lengths),
    )


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and the language-agnostic ``FEATURES`` (mostly square roots of ratios) of each full text."""
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in FEATURES)])
    return materialize(
        map_texts(to_documents(docs), _extract_batch_features, schema), "features"
    )


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with one weight per feature. ``origin`` centres the mean training strength at zero."""

    weights: dict[str, float]
    origin: float

    def strength(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(-self.origin),
        )


def build_preference_pairs(examples: DataFrame, pairs_per_doc: int = 4) -> DataFrame:
    """Build (``winner``, ``loser``) pairs from a bounded labelled sample, preferring label 1 over label 0.

    Each majority-class document appears in ``pairs_per_doc`` pairs, so the pair count is linear in the sample size.
    """
    labelled = examples.orderBy("doc_id").toArrow()
    ids = labelled["doc_id"].to_numpy()
    is_positive = labelled["label"].to_numpy() == 1
    n_pairs = (
        pairs_per_doc * max(is_positive.sum(), (~is_positive).sum())
        if is_positive.any() and not is_positive.all()
        else 0
    )
    rng = np.random.default_rng(0)
    winners, losers = (
        rng.permutation(np.resize(class_ids, n_pairs))
        for class_ids in (ids[is_positive], ids[~is_positive])
    )
    return examples.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


def fit_ranker(
    features: DataFrame, pairs: DataFrame, max_pairs: int = 100_000, ridge: float = 1.0
) -> Ranker:
    """Fit a ranker by minimising logistic loss on the feature differences of up to ``max_pairs`` hash-sampled pairs.

    Pairs that reference an unknown document are skipped. Duplicate and contradictory pairs all count. If no
    pairs remain, every document gets the same strength.
    """
    sample = bounded_sample(pairs.select("winner", "loser"), max_pairs)
    sampled_ids = sample.selectExpr("explode(array(winner, loser)) AS doc_id")
    feature_table = (
        join_ids(features, sampled_ids, "left_semi").toArrow().sort_by("doc_id")
    )
    pair_table = sample.toArrow().sort_by(
        [("winner", "ascending"), ("loser", "ascending")]
    )
    indices = pa.table(
        {
            name: pc.index_in(pair_table[name], feature_table["doc_id"])
            for name in pair_table.column_names
        }
    ).drop_null()
    if not indices.num_rows:
        return Ranker(dict.fromkeys(FEATURES, 0.0), 0.0)
    values = np.column_stack([feature_table[name].to_numpy() for name in FEATURES])
    scales = values.std(0) + 0.01
    differences = (
        values[indices["winner"].to_numpy()] - values[indices["loser"].to_numpy()]
    ) / scales
    weights = fit_logistic(differences, np.ones(len(differences)), ridge) / scales
    return Ranker(
        dict(zip(FEATURES, weights.tolist())), float(values.mean(0) @ weights)
    )


def compute_strength_quantiles(
    strengths: DataFrame, fractions: np.ndarray
) -> np.ndarray:
    """Return, for each fraction, a threshold with at most that fraction of documents below it. Ties stay above.

    Thresholds come from an exact histogram and lie midway between the adjacent strengths.
    """
    bin_index = F.expr(
        f"floor({_HISTOGRAM_BINS_PER_UNIT} * greatest(-{_MAX_STRENGTH}, least(strength, {_MAX_STRENGTH})))"
    )
    bins, counts = np.array(
        sorted(strengths.groupBy(bin_index).count().collect()) or [(0, 1)]
    ).T
    thresholds = (
        np.concatenate(
            (
                [bins[0] - _HISTOGRAM_BINS_PER_UNIT],
                (bins[:-1] + 1 + bins[1:]) / 2,
                [bins[-1] + _HISTOGRAM_BINS_PER_UNIT],
            )
        )
        / _HISTOGRAM_BINS_PER_UNIT
    )
    return thresholds[
        np.cumsum(counts).searchsorted(fractions * counts.sum() + 1e-9, "right")
    ]


def _find_best_threshold(strengths: DataFrame, examples: DataFrame) -> float:
    """Return the corpus quantile (in 0.1% steps) that misclassifies the fewest examples, the most central if tied."""
    thresholds = np.unique(
        compute_strength_quantiles(strengths, np.linspace(0, 1, 1001))
    )
    labelled = join_ids(strengths, examples, "inner").toArrow()
    values = labelled["strength"].to_numpy()
    labels = labelled["label"].to_numpy()
    if len(set(labels)) < 2:
        return thresholds[-1 if 0 in labels else 0]
    positives = np.sort(values[labels == 1])
    negatives = np.sort(values[labels == 0])
    errors = (
        positives.searchsorted(thresholds)
        + len(negatives)
        - negatives.searchsorted(thresholds)
    )
    best = thresholds[errors == errors.min()]
    return best[np.abs(best - (best[0] + best[-1]) / 2).argmin()]


@stored_result
def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    cutoff: float = 0.3,
    reject_share: float | None = None,
    max_examples: int = 25_000,
) -> DataFrame:
    """Return each document's ``doc_id``, ``strength``, ``score`` (0 to 1) and ``predicted`` (1 if score >= ``cutoff``).

    The ranker is trained on pairs from at most ``max_examples`` labelled documents. The score increases with
    strength and crosses ``cutoff`` at the corpus quantile ``reject_share``, which defaults to the quantile that
    best fits the labels. Identical texts get identical scores. Null text is scored as empty, and rows with the
    same id are treated as one document. If the labels contain a single class, every document gets that label.
    If there are no labels, every document passes.
    """
    features = extract_text_features(docs)
    examples = labelled_sample(labels, label_column, features, max_examples)
    ranker = fit_ranker(features, build_preference_pairs(examples))
    strengths = features.select("doc_id", ranker.strength().alias("strength"))
    if reject_share is None:
        threshold = _find_best_threshold(strengths, examples)
    else:
        threshold = compute_strength_quantiles(strengths, np.array([reject_share]))[0]
    clipped_strength = F.expr(
        f"greatest(-{_MAX_STRENGTH}, least(strength, {_MAX_STRENGTH}))"
    )
    score = 1 / (
        1 + F.exp(float(threshold) - math.log(cutoff / (1 - cutoff)) - clipped_strength)
    )
    return strengths.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= cutoff).cast("int")
    )
