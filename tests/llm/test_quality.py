import math
import re
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from ledgerwatch.llm.logistic import sigmoid
from ledgerwatch.llm.quality import (
    FEATURES,
    fit_ranker,
    score_quality,
    compute_strength_quantiles,
    extract_text_features,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " ### "),
    lambda text: f"{text.split()[0]} " * 50,
)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_ranker_recovers_true_weights_from_pairwise_preferences(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(300, len(FEATURES)))
    weights = rng.normal(size=len(FEATURES)) / 2
    left, right = rng.integers(300, size=(2, 20_000))
    left_wins = rng.random(len(left)) < sigmoid(
        (values[left] - values[right]) @ weights
    )
    pairs = pd.DataFrame(
        {
            "winner": [*np.where(left_wins, left, right), 999],
            "loser": [*np.where(left_wins, right, left), 0],
        }
    )
    features = pd.DataFrame(values, columns=FEATURES).assign(doc_id=range(300))
    ranker = fit_ranker(spark.createDataFrame(features), spark.createDataFrame(pairs))
    assert list(ranker.weights.values()) == pytest.approx(weights, abs=0.1)


def test_features_match_reference_implementation(spark):
    def compute_expected_features(text):
        words = brute_force.spaced_words(text)
        n_bytes = max(len(text.encode()), 1)
        word_lengths = [len(word.encode()) for word in words]
        n_words = max(len(words), 1)
        char_classes = (
            "A-Z",
            "0-9",
            r"\n",
            ".",
            ",;:",
            "!?",
            r"()<>\[\]{}",
            r"/\\_|",
            "#$%&*+=@^~",
        )
        ratios = [
            len(re.findall(f"[{char_class}]", text)) / n_bytes
            for char_class in char_classes
        ]
        counts = [
            sum(length <= 3 for length in word_lengths),
            sum(length > 20 for length in word_lengths),
        ]
        counts.append(
            sum(word.isascii() and not re.search("[a-z]", word) for word in words)
        )
        counts.append(sum(left == right for left, right in pairwise(words)))
        counts += [
            max(len(words) - width + 1 - len(brute_force.runs(words, width)), 0)
            for width in (1, 3)
        ]
        ratios += [count / n_words for count in counts]
        return (
            *map(math.sqrt, ratios),
            math.log1p(sum(word_lengths) / n_words),
            math.log1p(len(words)),
        )

    texts = {
        n: f"{corrupt(generate_text(n, 60))}, (see p. 12/b)!\n{'x' * 21}"
        for n, corrupt in enumerate(TEXT_CORRUPTIONS)
    } | EDGE_CASE_TEXTS
    expected = {
        doc_id: pytest.approx(compute_expected_features(text or ""))
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_doc_id(extract_text_features(documents(spark, texts)), *FEATURES)
        == expected
    )


def test_quantile_thresholds_lie_between_strengths_and_keep_ties_together(spark):
    strengths_df = spark.createDataFrame(
        [(value,) for value in (-4.0, 0.0, 0.0, 0.0, 2.0)], "strength double"
    )
    thresholds = compute_strength_quantiles(
        strengths_df, np.array([0, 0.2, 0.6, 0.8, 1])
    )
    assert thresholds == pytest.approx([-5, -2, -2, 1, 3], abs=0.01)


def test_scores_generalise_to_unlabelled_documents(spark):
    high_quality = {
        doc_id: generate_text(doc_id, 30 + doc_id) + "." for doc_id in range(120)
    }
    low_quality = {
        200 + doc_id: TEXT_CORRUPTIONS[doc_id % 3](high_quality[doc_id])
        for doc_id in range(0, 120, 4)
    }
    texts = (
        high_quality
        | low_quality
        | {500: high_quality[1], 501: generate_text(1, 30_000)}
        | EDGE_CASE_TEXTS
    )
    label_rows = [
        (doc_id, int(doc_id in high_quality))
        for doc_id in high_quality | low_quality
        if doc_id % 5
    ] + [(0, None), (None, 1)]
    scores = collect_by_doc_id(
        score_quality(documents(spark, texts), labels(spark, label_rows)),
        "score",
        "predicted",
    )

    assert scores.keys() == texts.keys()
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for score, predicted in scores.values()
    )
    assert {
        doc_id for doc_id in high_quality | low_quality if not scores[doc_id][1]
    } == low_quality.keys()
    assert scores[500] == scores[1] and scores[-7] == scores[-6]


@pytest.mark.parametrize(("marks", "outcome"), [([], 1), ([(1, 0)], 0)])
def test_prediction_is_constant_without_preference_pairs(spark, marks, outcome):
    scores_df = score_quality(
        documents(spark, {1: "some words", 2: None}), labels(spark, marks)
    )
    assert collect_by_doc_id(scores_df, "predicted") == {1: outcome, 2: outcome}


def test_empty_input_returns_no_rows(spark):
    assert score_quality(
        documents(spark, {}), labels(spark, [(1, 1)]), reject_share=0.1
    ).isEmpty()
