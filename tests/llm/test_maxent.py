import math
import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from ledgerwatch.llm.maxent import (
    BRANCHING_FACTOR,
    END,
    MaxEntConfig,
    _tokenize,
    score_texts,
    train_language_model,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    made_up_word,
    generate_text,
)

SMALL_SETTINGS = MaxEntConfig(hash_bits=12, frequent_words=60, tokens_per_task=5000)
HELD_OUT_IDS = range(10, 20)


def generate_markov_text(seed, num_words=150):
    """Generate text in which each word is usually determined by the word two positions earlier."""
    rng = random.Random(seed)
    word_ids = [seed % 30, seed % 7]
    while len(word_ids) < num_words:
        word_ids.append(
            (word_ids[-2] * 7 + 1) % 31 if rng.random() < 0.9 else rng.randrange(31)
        )
    return " ".join(map(made_up_word, word_ids))


@pytest.fixture(scope="module")
def texts():
    return (
        {doc_id: generate_markov_text(doc_id) for doc_id in range(300)}
        | {300: generate_text(1, 20_000), 19: generate_text(2, 200)}
        | EDGE_CASE_TEXTS
    )


@pytest.fixture(scope="module")
def model(spark, texts):
    return train_language_model(
        documents(
            spark,
            {doc_id: texts[doc_id] for doc_id in texts if doc_id not in HELD_OUT_IDS},
        ),
        SMALL_SETTINGS,
    )


@pytest.fixture(scope="module")
def scores(spark, texts, model):
    return score_texts(documents(spark, texts), model)


def test_unigram_scores_match_brute_force_for_frequent_rare_and_unknown_words(
    texts, model, scores
):
    assert len(model.predictor.classes.words) <= 60 < model.distinct
    expected = brute_force.compute_unigram_scores(texts, texts.keys() - HELD_OUT_IDS)
    assert collect_by_doc_id(scores, "n_tokens", "n_known", "base_score") == {
        doc_id: pytest.approx(expected[doc_id]) for doc_id in texts
    }
    assert expected[19][1] < expected[19][0] and expected[-7][:2] == (1, 1)


def test_skip_gram_features_outperform_unigrams_on_held_out_texts(scores):
    scores_by_doc = collect_by_doc_id(scores, "score", "base_score")
    assert all(
        scores_by_doc[doc_id][1] / 2 < scores_by_doc[doc_id][0] < 0
        for doc_id in HELD_OUT_IDS[:-1]
    )


def test_score_matches_per_token_hierarchical_softmax(texts, model, scores):
    classes = model.predictor.classes
    weights = model.predictor.weights
    leaf_by_word = dict(zip(classes.words.to_pylist(), classes.leaves.tolist()))
    scores_by_doc = collect_by_doc_id(scores, "score", "base_score")

    def mix_hash(value):
        product = value * 0x9E3779B97F4A7C15 % 2**64
        return product ^ product >> 32

    def compute_log_prob_gain(history, leaf, level):
        node, branch = divmod(
            leaf // BRANCHING_FACTOR ** (SMALL_SETTINGS.depth - level - 1),
            BRANCHING_FACTOR,
        )
        logits = classes.priors[level][node].astype(float)
        for feature_index, distances in enumerate(SMALL_SETTINGS.features):
            context_hash = 0
            for distance in distances:
                context_hash = mix_hash(
                    context_hash
                    + 1
                    + (
                        xxh3_64_intdigest(history[-distance])
                        if distance <= len(history)
                        else 0
                    )
                )
            slot = mix_hash(context_hash + node * SMALL_SETTINGS.depth + level) >> (
                64 - SMALL_SETTINGS.hash_bits
            )
            logits += weights[(feature_index << SMALL_SETTINGS.hash_bits) + slot]
        return (
            logits[branch]
            - np.logaddexp.reduce(logits)
            - classes.priors[level][node, branch]
        ) / math.log(10)

    for doc_id in (0, 12, 19, -2, -7):
        tokens, (score, expected) = [
            *brute_force.spaced_words(texts[doc_id]),
            END,
        ], scores_by_doc[doc_id]
        for position, token in enumerate(tokens):
            leaf = leaf_by_word.get(token, BRANCHING_FACTOR**SMALL_SETTINGS.depth - 1)
            history = [word.encode() for word in tokens[:position]]
            expected += sum(
                compute_log_prob_gain(history, leaf, level)
                for level in range(SMALL_SETTINGS.depth)
            )
        assert score == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("context", ["", "de fi go", "never seen before"])
def test_next_word_probabilities_sum_to_one(model, context):
    counts = dict(model.counts.collect()) | {"unknown": 0}
    tokens = _tokenize(pa.array([f"{context} {word}" for word in counts]))
    gains = model.predictor.gains(tokens, model.predictor.classes.entries(tokens))
    unigram_probs = (np.array(list(counts.values())) + 1) / (
        model.tokens + model.distinct + 1
    )
    assert END in counts
    assert unigram_probs @ 10 ** gains[
        tokens.bounds[:-1] + len(context.split())
    ] == pytest.approx(1, abs=1e-4)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(documents(spark, {}), SMALL_SETTINGS)
    scores = score_texts(documents(spark, {1: "two words"}), model)
    assert collect_by_doc_id(scores, "n_tokens", "n_known", "score") == {1: (3, 0, 0)}
    assert score_texts(documents(spark, {}), model).isEmpty()
