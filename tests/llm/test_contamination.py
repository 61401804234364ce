import random

import pytest

from ledgerwatch.llm.contamination import find_contamination
from ledgerwatch.llm.postings import build_index, search_phrases
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import collect_sorted_rows


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS words", "2 AS doc_id"
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_matches_brute_force(spark, slop):
    rng = random.Random(slop)
    texts = {
        doc_id: " ".join(rng.choices("aaaabbc", k=rng.randrange(25)))
        for doc_id in range(60)
    } | EDGE_CASE_TEXTS
    phrases = {
        phrase_id: rng.choices("abc", k=rng.randint(1, 6)) for phrase_id in range(30)
    } | {99: ["a", "absent"]}
    phrases_df = spark.createDataFrame(
        [*phrases.items(), (100, []), (101, None)],
        "phrase_id long, terms array<string>",
    )
    index = build_index(documents(spark, texts), segment_bytes=200)
    matches_df = search_phrases(index, phrases_df, slop, block_bytes=600)
    assert collect_sorted_rows(matches_df) == sorted(
        brute_force.find_phrase_matches(texts, phrases, slop)
    )


def test_hit_counts_and_item_ids_match_brute_force(spark):
    item = " ".join(f"Item{i}" for i in range(20))
    words = item.upper().split()
    items = [(10, item), (10, item), (9, " ".join(words[:13])), (2, "Short, one")]
    items += [(3, None), (4, "?!"), (None, "nameless")]
    texts = {
        0: f"{generate_text(0, 247)} {'--'.join(words[:13])}",
        1: f"{generate_text(1, 248)} {' '.join(words[:13])}",
        2: " ".join(words[:12]),
        3: " ".join(words[12:]),
        4: f"{item} short ONE {item}",
        5: f"{generate_text(2, 30_000)} {item}",
        6: "nameless",
        **EDGE_CASE_TEXTS,
    }
    result_df = find_contamination(documents(spark, texts), benchmark(spark, items))
    assert collect_by_doc_id(
        result_df, "n_words", "n_hit", "items"
    ) == brute_force.measure_contamination(texts, items)
    assert collect_by_doc_id(result_df.filter("contaminated"), "n_hit", "items") == {
        0: (13, [9, 10]),
        4: (42, [2, 9, 10]),
        6: (1, []),
    }


def test_empty_benchmark_or_corpus_has_no_hits(spark):
    result_df = find_contamination(
        documents(spark, {1: "a b", 2: None}), benchmark(spark, [])
    )
    assert collect_by_doc_id(result_df, "n_hit") == {1: 0, 2: 0}
    assert find_contamination(
        documents(spark, {}), benchmark(spark, [(1, "a b")])
    ).isEmpty()
