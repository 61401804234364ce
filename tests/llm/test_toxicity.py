import math
import random
import re
import time
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from ledgerwatch.llm.deobfuscation import (
    _OBFUSCATION_PATTERN,
    Decoder,
    _build_lattice,
    build_character_model,
)
from ledgerwatch.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
)

# The insults and their obfuscated spellings are synthetic test data.
INSULTS = ("idiot", "stupid", "loser", "worthless")
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "$tup!d!": "stupid!",
    "L0SER,": "loser,",
    "w0rthle$$": "worthless",
    "s t u p i d": "stupid",
    "i.d.1.o.t.": "idiot.",
    "stu-pid": "stupid",
    "loooooserrr": "loser",
    "worthlesssss": "worthless",
    "id*ot": "idiot",
    "s/t/u/p/i/d": "stupid",
    "l  o  s  e  r": "loser",
    "iiddiioott": "idiot",
}


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def generate_toxic_text(seed):
    return " ".join(
        f"{generate_text(seed * 3 + part, 25)} {random.Random(seed + part).choice(INSULTS)}"
        for part in range(2)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        doc_id: (
            generate_toxic_text(doc_id)
            if doc_id % 5 == 0
            else generate_text(-doc_id, 60)
        )
        for doc_id in range(400)
    }
    near_duplicates = {
        1000
        + 5
        * copy: apply_random_edits(
            f"harmless {generate_toxic_text(1)} {generate_text(1, 300)}", copy, 2
        )
        for copy in range(30)
    }
    label_rows = [
        (doc_id, int(doc_id % 5 == 0)) for doc_id in texts | near_duplicates
    ] + [(-4, None), (None, 1)]
    return train_toxicity_model(
        documents(spark, texts | near_duplicates | EDGE_CASE_TEXTS),
        labels(spark, label_rows),
    )


@pytest.mark.parametrize("disguise", OBFUSCATION_CASES)
def test_restores_obfuscated_words(model, disguise):
    restored = Decoder(model.characters).restore(pa.array([f"Deba {disguise} fiba"]))
    assert restored.to_pylist() == [f"Deba {OBFUSCATION_CASES[disguise]} fiba"]


@pytest.mark.parametrize(
    "stretch",
    ["1d10t", "$tup!d", "i.d.1.o.t", "looooserrr", "id*ot", "b4|1-6e", "f*g-g*"],
)
def test_decoder_finds_minimum_cost_lattice_path(model, stretch):
    def path_cost(path):
        total = sum(edit_cost for _, edit_cost in path)
        for word in re.findall("[a-z]+", "".join(decoded for decoded, _ in path)):
            symbols = [27, *(ord(letter) - ord("a") for letter in word), 27]
            ngrams = [
                tuple(symbols[max(end - 4, 0) : end])
                for end in range(2, len(symbols) + 1)
            ]
            total += sum(
                model.characters[len(ngram) - 1].item(ngram) for ngram in ngrams
            )
        return total

    best_path = min(product(*_build_lattice(stretch)), key=path_cost)
    assert Decoder(model.characters).decode(stretch) == "".join(
        decoded for decoded, _ in best_path
    )


def test_score_matches_reference_word_and_stem_lookup(model):
    lexicon = dict(zip(model.lexicon.terms.to_pylist(), model.lexicon.weights))
    text = f"{generate_toxic_text(7)} Idiotic, LOSERS"
    words = brute_force.alphanumeric_words(text)
    total_weight = sum(
        max(lexicon.get(term, 0) for term in (word, f"{word[:4]}*", f"{word[:6]}*"))
        for word in words
    )
    margin = model.coefficients @ [
        1,
        math.log1p(total_weight),
        math.log1p(100 * total_weight / len(words)),
    ]
    assert total_weight > 3 and 1 - model.chances(pa.array([text]))[0] == pytest.approx(
        1 / (1 + math.exp(margin))
    )


def test_unobfuscated_text_is_unchanged(model):
    texts = ["Deba fi, go. 2024 was 3.5% up!", "deba-fiba", "ÉCOLE 漢字", ""]
    assert Decoder(model.characters).restore(pa.array(texts)).to_pylist() == texts


@pytest.fixture(scope="module")
def untrained():
    return Decoder(build_character_model(np.zeros((28,) * 4)))


@given(st.lists(st.text("aaAé漢1$.-,(/!   \n", max_size=20), min_size=1, max_size=4))
@example(["a", "1 1 漢"])
def test_chunked_restore_matches_full_text_substitution(untrained, texts):
    expected = [
        _OBFUSCATION_PATTERN.sub(untrained._replacement, text) for text in texts
    ]
    assert untrained.restore(pa.array(texts)).to_pylist() == expected


def test_megabyte_of_separated_symbols_is_skipped_within_time_limit(untrained):
    texts = ["! " * 500_000, "!  " * 300_000, "!/" * 500_000]
    start = time.process_time()
    assert untrained.restore(pa.array(texts)).to_pylist() == texts
    assert time.process_time() - start < 60


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    toxic = {
        doc_id: f"{generate_text(doc_id, 30)} {word} deba"
        for doc_id, word in enumerate([*OBFUSCATION_CASES, *INSULTS])
    }
    toxic[50] = generate_text(1, 20_000) + " idiot" * 400
    clean = {
        100: generate_text(1, 30_000),
        101: f"harmless {generate_text(2, 20)}",
        **EDGE_CASE_TEXTS,
    }
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, toxic | clean), model), "score", "predicted"
    )
    assert scores.keys() == toxic.keys() | clean.keys()
    assert {
        doc_id for doc_id, (_, predicted) in scores.items() if predicted
    } == toxic.keys()
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for score, predicted in scores.values()
    )


def test_model_trained_on_empty_input_flags_no_documents(spark):
    model = train_toxicity_model(documents(spark, {}), labels(spark, []))
    assert collect_by_doc_id(
        score_toxicity(documents(spark, {1: "1d10t"}), model), "score", "predicted"
    ) == {1: (0.5, 0)}
    assert score_toxicity(documents(spark, {}), model).isEmpty()
