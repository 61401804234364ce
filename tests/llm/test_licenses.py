import math
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from ledgerwatch.llm.licenses import scan_licenses
from ledgerwatch.llm.notices import FAMILY_PHRASES, TEMPLATES, Template
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

TEXTS = {
    0: "CC-BY cc by CC cc\nby. All RIGHTS reserved",
    1: "by cc, all the rights reserved; general public licenses, écc by",
    2: "Apache License 2.0",
    3: f"Licensed under the Apache License. {generate_text(1, 20)} Version 2.0",
    4: "Permission is hereby granted, for a fee, to any person obtaining a copy of this software",
    5: f"{generate_text(2, 30_000)} under the GNU General Public License, version 2",
    **{
        100 + template_id: f"{generate_text(template_id, 9)} {template.text}."
        for template_id, template in enumerate(TEMPLATES)
    },
    **EDGE_CASE_TEXTS,
}


@pytest.fixture(scope="module")
def scanned(spark):
    """Return the license scan result and the physical plan of every step written to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        return scan_licenses(documents(spark, TEXTS)), plans


def test_family_phrase_positions_match_brute_force(scanned):
    result = collect_by_doc_id(scanned[0], "n_words", "matches")
    phrases = {
        template_id: template.text.split()
        for template_id, template in enumerate(FAMILY_PHRASES)
    }
    actual = [
        (doc_id, match["template"], match["start"])
        for doc_id, (_, matches) in result.items()
        for match in matches
    ]
    expected = [match[:3] for match in brute_force.find_phrase_matches(TEXTS, phrases)]
    assert sorted(match for match in actual if match[1] in phrases) == sorted(expected)
    assert all(
        result[doc_id][0] == len(brute_force.alphanumeric_words(text))
        for doc_id, text in TEXTS.items()
    )


def test_each_template_matches_own_text_with_full_coverage(scanned):
    result = collect_by_doc_id(scanned[0], "matches")
    for template_id, template in enumerate(TEMPLATES):
        assert {
            "start": 9,
            "template": template_id,
            "label": template.label,
            "coverage": 1.0,
        } in result[100 + template_id]


def test_match_requires_only_key_phrases_at_expected_offsets(scanned):
    result = collect_by_doc_id(scanned[0], "labels", "score")
    assert result[2][0] == ["apache-2.0"] and 0.3 < result[2][1] < 0.9
    assert result[5] == (["gpl", "gpl-2.0"], 1.0)
    assert all(result[doc_id] == ([], 0.0) for doc_id in (1, 3, 4, *EDGE_CASE_TEXTS))


def test_matches_and_coverage_equal_brute_force(spark):
    texts = {doc_id: text for doc_id, text in TEXTS.items() if doc_id != 5}
    words_by_doc = {
        doc_id: brute_force.alphanumeric_words(text) for doc_id, text in texts.items()
    }
    doc_freq = Counter(word for words in words_by_doc.values() for word in set(words))
    expected = {}
    for template_id, template in enumerate(TEMPLATES):
        terms = brute_force.alphanumeric_words(template.text)
        weights = [
            1 + math.log((len(texts) + 1) / (1 + doc_freq[term])) for term in terms
        ]
        required_offsets = set()
        for phrase in map(brute_force.alphanumeric_words, template.key_phrases):
            phrase_start = next(
                i for i in range(len(terms)) if terms[i : i + len(phrase)] == phrase
            )
            required_offsets.update(range(phrase_start, phrase_start + len(phrase)))
        for doc_id, words in words_by_doc.items():
            word_at = dict(enumerate(words))
            for start in range(-len(terms), len(words)):
                matched_offsets = {
                    offset
                    for offset, term in enumerate(terms)
                    if word_at.get(start + offset) == term
                }
                if required_offsets <= matched_offsets:
                    expected[doc_id, template_id, max(start, 0)] = sum(
                        weights[offset] for offset in matched_offsets
                    ) / sum(weights)

    result = collect_by_doc_id(
        scan_licenses(documents(spark, texts), slack=0), "matches", "score"
    )
    actual = {
        (doc_id, match["template"], match["start"]): match["coverage"]
        for doc_id in result
        for match in result[doc_id][0]
    }
    assert actual == pytest.approx(expected)
    assert all(
        score == max((match["coverage"] for match in matches), default=0)
        for matches, score in result.values()
    )


def test_plans_have_no_python_udfs_or_cross_joins(scanned):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(scanned[1])
    )


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="own-terms"):
        scan_licenses(
            documents(spark, {}), [Template("own-terms", "use freely", ("never",))]
        )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, {})).isEmpty()
