import random
from fractions import Fraction

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from ledgerwatch.llm.near_copies import near_copy_groups
from ledgerwatch.llm.set_trie import OrderedSet, SetTrie
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
)


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def groups(spark, texts, **options):
    return collect_by_doc_id(
        near_copy_groups(documents(spark, texts), **options),
        "n_shingles",
        "component_id",
    )


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
        max_size=25,
    ),
    st.integers(1, 10),
)
def test_trie_components_match_all_pairs_comparison(sets, threshold_tenths):
    trie = SetTrie(Fraction(threshold_tenths, 10))
    texts = {}
    for label, (shared, n_unique) in enumerate(sets):
        entry = OrderedSet(label, len(shared) + n_unique, np.array(sorted(shared)))
        trie.link(entry)
        trie.insert(entry)
        texts[label] = " ".join(
            [
                *map(str, shared),
                *(f"own-{label}-{number}" for number in range(n_unique)),
            ]
        )
    expected = brute_force.find_jaccard_components(
        texts, 1, Fraction(threshold_tenths, 10)
    )
    assert all(
        trie.groups.find(label) == component
        for label, (_, component) in expected.items()
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    long_text = generate_text(1, 20_000)
    passage = generate_text(2, 90)
    texts = {
        0: make_numbered_words(0, 104),
        1: make_numbered_words(0, 84).upper(),
        2: make_numbered_words(200, 304),
        3: make_numbered_words(200, 283),
        4: long_text,
        5: apply_random_edits(long_text, 1, 300),
        6: "a b c",
        7: "A\tb\n c",
        8: "c b a",
        **{
            40 - step: make_numbered_words(1000 + 10 * step, 1104 + 10 * step)
            for step in range(12)
        },
        **{50 + copy: f"{passage} {generate_text(copy + 9, 15)}" for copy in range(20)},
        **EDGE_CASE_TEXTS,
    }
    result = groups(spark, texts)
    assert result == brute_force.find_jaccard_components(texts)
    assert [result[doc_id][1] for doc_id in (1, 3, 5, 7, 8, 40, 69, -3, -5)] == [
        0,
        3,
        4,
        6,
        8,
        29,
        69,
        -4,
        -5,
    ]


def test_components_match_brute_force_when_clusters_span_many_cells(spark):
    rng, texts = random.Random(3), []
    for cluster in range(4):
        texts.append(generate_text(cluster, 60))
        for copy in range(50):
            texts.append(
                apply_random_edits(
                    rng.choice(texts[-copy - 1 :]), rng.random(), rng.randrange(7)
                )
            )
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force.find_jaccard_components(texts, 3, Fraction(7, 10))
    assert groups(spark, texts, width=3, threshold=0.7, cell_size=3000) == expected
    assert 10 < len({component for _, component in expected.values()}) < 150


def test_empty_input_returns_no_rows(spark):
    assert groups(spark, {}) == {}
