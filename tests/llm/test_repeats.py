import random
from collections import Counter

import pytest

from ledgerwatch.llm.repeats import remove_repeats
from ledgerwatch.llm.short_repeats import documents_with_repeated_words
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
)


def run_repeat_removal(spark, texts, **options):
    result = collect_by_doc_id(
        remove_repeats(documents(spark, texts), **options), "spans", "kept", "n_bytes"
    )
    assert all(
        n_bytes == len((texts[doc_id] or "").encode())
        for doc_id, (_, _, n_bytes) in result.items()
    )
    return {
        doc_id: ([tuple(span.values()) for span in spans], kept_bytes)
        for doc_id, (spans, kept_bytes, _) in result.items()
    }


def test_repeated_spans_have_exact_byte_offsets(spark):
    at_threshold = generate_text(1, 200)[:400]
    below_threshold = generate_text(2, 200)[:399]
    split_text = generate_text(3, 200)[:500]
    base_text = generate_text(4, 600)
    texts = {
        0: f"<{at_threshold}>{below_threshold}]",
        1: f"({at_threshold})({below_threshold})",
        2: split_text[:250],
        3: split_text[250:],
        4: split_text,
        5: "a" * 400,
        6: "b" * 401,
        7: "é" + generate_text(5, 100) + "é|è" + generate_text(5, 100) + "è",
        8: generate_text(6, 15_000) + at_threshold + generate_text(7, 15_000),
        9: "ab " * 70 + generate_text(8, 20) + "ab " * 200,
        **{
            10 + copy: apply_random_edits(base_text, copy, copy // 2)
            for copy in range(12)
        },
        **EDGE_CASE_TEXTS,
    }
    result = run_repeat_removal(spark, texts)
    assert result == brute_force.remove_repeated_spans(texts, 400)
    assert [result[doc_id][0] for doc_id in range(7)] == [
        [(1, 401)],
        [(1, 401)],
        [],
        [],
        [],
        [],
        [(0, 401)],
    ]


@pytest.mark.parametrize(
    ("length", "alphabet"), [(3, "abcdefghijklmnopqrstuvwx"), (40, "aaaaaaaaab")]
)
def test_finds_dense_overlapping_repeats_in_small_and_large_groups(
    spark, length, alphabet
):
    rng = random.Random(length)
    texts = {
        doc_id: "".join(rng.choices(alphabet, k=rng.randrange(200)))
        for doc_id in range(80)
    }
    assert run_repeat_removal(
        spark, texts, min_bytes=length, crowd=4
    ) == brute_force.remove_repeated_spans(texts, length)


def test_returns_documents_with_and_without_spans(spark):
    texts = {
        0: f"<{generate_text(1, 200)}>",
        1: f"({generate_text(1, 200)})",
        2: generate_text(2, 200),
        **EDGE_CASE_TEXTS,
    }
    assert run_repeat_removal(spark, texts) == brute_force.remove_repeated_spans(
        texts, 400
    )


def test_word_ngrams_find_repeats_below_byte_threshold(spark):
    passages = {length: generate_text(length, length) for length in (30, 50, 51, 60)}
    texts = {
        10 * length
        + copy: f"{generate_text(-length - copy, 40 * copy)} <{copy} {passage} {copy}> {generate_text(9 + copy, 20)}"
        for length, passage in passages.items()
        for copy in range(2)
    }
    words = passages[60].split()
    texts |= {
        1: "a " * 51,
        2: "b " * 52,
        3: " ".join(words[:30]),
        4: " ".join(words[30:]),
        **EDGE_CASE_TEXTS,
    }
    texts |= {
        5: "\n".join(words[9:]).upper(),
        6: f"{generate_text(1, 30_000)} {passages[51]}",
    }

    def extract_ngrams(text):
        tokens = brute_force.spaced_words(text)
        return [tuple(tokens[start : start + 51]) for start in range(len(tokens) - 50)]

    counts = Counter(ngram for text in texts.values() for ngram in extract_ngrams(text))
    expected = {
        doc_id
        for doc_id, text in texts.items()
        if any(counts[ngram] > 1 for ngram in extract_ngrams(text))
    }
    result_df = documents_with_repeated_words(
        documents(spark, texts), spark.range(600, 602).toDF("doc_id"), 51
    )
    assert (
        collect_by_doc_id(result_df, "doc_id").keys()
        == expected
        == {2, 5, 6, 510, 511, 600, 601}
    )


def test_empty_input_returns_no_rows(spark):
    assert run_repeat_removal(spark, {}) == {}
    assert documents_with_repeated_words(
        documents(spark, EDGE_CASE_TEXTS), documents(spark, {}), 51
    ).isEmpty()
