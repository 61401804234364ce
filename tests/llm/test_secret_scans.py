"""Tests for secret scanning. All keys, tokens and passwords in this module are fake."""

import math
import random
from collections import Counter
from hashlib import sha256
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow.parquet as pq
import pytest

from ledgerwatch.llm import markov
from ledgerwatch.llm.markov import generate_labelled_strings, train_markov_models
from ledgerwatch.llm.queries import secret_spans
from ledgerwatch.llm.secret_scans import SecretFormat, scan_secrets
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import collect_sorted_rows

FAKE_SECRET = "q7Zx2LpV9mKw4RtB8nYc3HdF"
IDENTIFIERS = """
    internationalization AbstractSingletonProxyFactoryBean getElementsByTagName MAXIMUM_RETRY_ATTEMPTS
    /usr/share/doc/python3/examples background-color-secondary ConcurrentModificationException
    test_reconciles_monthly_totals_2024 12345678901234567890 Donaudampfschifffahrt ------------------------""".split()


@pytest.fixture(scope="module")
def models(spark):
    return train_markov_models(
        generate_labelled_strings(
            documents(
                spark, {n: generate_text(n, 200) for n in range(20)} | EDGE_CASE_TEXTS
            )
        )
    )


def collect_secret_spans(spark, models, texts, **options):
    findings = collect_by_doc_id(
        scan_secrets(documents(spark, texts), models, **options), "findings"
    )
    return {
        doc_id: [(span["kind"], span["start"], span["end"]) for span in spans]
        for doc_id, spans in findings.items()
    }


def test_known_format_findings_match_reference_regexes(spark, models):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "PassWd",
        "toKen",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "🙂",
        "é",
        "\0",
        "abcde",
        "f" * 12,
    ]
    parts += [
        "AKIA" + "Z9" * 6,
        "A1B2",
        "0123456789ab",
        "secret = ",
        "token=token: abcdef",
    ]
    texts = {
        n: "".join(rng.choices(parts, k=rng.randrange(60))) for n in range(300)
    } | EDGE_CASE_TEXTS
    findings = collect_secret_spans(spark, models, texts, min_log_ratio=math.inf)
    assert findings == {
        doc_id: brute_force.find_known_format_secrets(text)
        for doc_id, text in texts.items()
    }
    assert {kind for spans in findings.values() for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_random_token_is_reported_unless_covered_by_known_format(spark, models):
    texts = {
        0: f"🙂 Bearer {FAKE_SECRET}==, then",
        1: f"password: {FAKE_SECRET}",
        2: " ".join(IDENTIFIERS),
    }
    assert collect_secret_spans(spark, models, texts) == {
        0: [("random", 9, 35)],
        1: [("assign", 0, 34)],
        2: [],
    }


def test_custom_formats_replace_defaults(spark, models):
    formats = [SecretFormat("pin", r"PIN (\d+)", value=1, min_length=4)]
    assert collect_secret_spans(
        spark, models, {0: "PIN 12, PIN 1234, token=sesame"}, formats=formats
    ) == {0: [("pin", 8, 16)]}


def test_detects_unseen_keys_across_alphabets(spark, models):
    rng = random.Random(2)
    alphabets = [
        ascii_letters + digits + "+/",
        ascii_letters,
        ascii_uppercase + "234567",
        ascii_lowercase + digits,
    ]
    keys = {
        n: "".join(rng.choices(alphabets[n % 4], k=rng.randrange(24, 48)))
        for n in range(400)
    }
    false_negatives = Counter(
        n % 4
        for n, spans in collect_secret_spans(spark, models, keys).items()
        if not spans
    )
    assert max(false_negatives.values(), default=0) <= 3


def test_log_ratios_match_reference_markov_chains(spark):
    samples = [
        ("aB3+x", 1),
        ("zZ9/q", 1),
        ("aB3+x", 1),
        ("get_name", 0),
        ("naïve", 0),
        ("", 1),
        (None, 0),
        ("x", 7),
    ]

    def iter_transitions(string):
        chars = 2 * markov.START + "".join(
            char for char in string or "" if char in markov.ALPHABET
        )
        for prev2, prev1, char in zip(chars, chars[1:], chars[2:]):
            yield [
                (0, markov.shape_of(prev1)),
                (1, prev1),
                (2, markov.shape_of(prev2) + prev1),
            ], char

    def log_likelihood(string, label):
        train_transitions = [
            transition
            for sample, sample_label in samples
            if sample_label == label
            for transition in iter_transitions(sample)
        ]
        counts = Counter(
            (context, char)
            for contexts, char in train_transitions
            for context in contexts
        )
        total = 0.0
        for contexts, char in iter_transitions(string):
            probability = 1 / len(markov.ALPHABET)
            for context in contexts:
                context_count = sum(
                    counts[context, symbol] for symbol in markov.ALPHABET
                )
                prior = markov.PRIOR_COUNT + markov.PRIOR_SHARE * context_count
                probability = (counts[context, char] + prior * probability) / (
                    context_count + prior
                )
            total += math.log(probability)
        return total

    strings = dict(enumerate(["aB3+q", "get_na", "é", "", None, FAKE_SECRET]))
    trained_models = train_markov_models(
        spark.createDataFrame([*samples, ("y", None)], "string string, label int")
    )
    strings_df = spark.createDataFrame(strings.items(), "doc_id long, value string")
    scored_df = trained_models.log_ratios(strings_df, "value", ["doc_id"])
    expected = {
        doc_id: log_likelihood(string, 1) - log_likelihood(string, 0)
        for doc_id, string in strings.items()
    }
    assert collect_by_doc_id(scored_df, "log_ratio") == pytest.approx(
        expected, abs=1e-4
    )


def test_scans_long_texts_and_tokens_without_truncation(spark, models):
    texts = {
        0: "é token=sesame " * 40_000,
        1: "é" + FAKE_SECRET * 20_000,
        2: "token" + " " * 500_000,
    }
    assert collect_secret_spans(spark, models, texts) == {
        0: brute_force.find_known_format_secrets(texts[0]),
        1: [("random", 1, len(texts[1]))],
        2: [],
    }


def test_empty_corpus_trains_usable_models_and_returns_no_rows(spark):
    models = train_markov_models(generate_labelled_strings(documents(spark, {})))
    assert collect_secret_spans(spark, models, {}) == {}
    assert collect_secret_spans(spark, models, {0: FAKE_SECRET}) == {
        0: [("random", 0, len(FAKE_SECRET))]
    }


def test_sample_scan_has_no_python_udfs_or_false_positives(spark, sample_dir):
    report_df = secret_spans(spark, sample_dir)
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Python" not in plan
        and "Arrow" not in plan
    )
    expected = {}
    for doc_id, text in collect_sorted_rows(
        pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    ):
        spans = ",".join(
            ":".join(map(str, span))
            for span in brute_force.find_known_format_secrets(text)
        )
        expected[doc_id] = (
            *map(spans.count, ("assign", "access", "hex")),
            sha256(spans.encode()).hexdigest(),
            spans,
        )
    assert (
        collect_by_doc_id(
            report_df, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
        )
        == expected
    )
