import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerwatch.llm import corpus, tasks
from ledgerwatch.llm.tasks import pieces, decode_texts
from ledgerwatch.llm.words import (
    ALPHANUMERIC_BYTE_MAP,
    WHITESPACE_BYTE_MAP,
    TokenizedTexts,
    alphanumeric_words,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support import count_rows_by_value, physical_plan, count_shuffled_rows

TEXTS = st.lists(
    st.text("aAbZ9_é \t\n\x1c\u00a0.", max_size=30), min_size=1, max_size=6
)


@given(TEXTS)
def test_tokenized_texts_match_regex_tokenizers(texts):
    for byte_map, tokenize in (
        (WHITESPACE_BYTE_MAP, brute_force.spaced_words),
        (ALPHANUMERIC_BYTE_MAP, brute_force.alphanumeric_words),
    ):
        tokenized = TokenizedTexts.of(pa.array(["skipped", *texts])[1:], byte_map)
        tokens = tokenized.vocabulary.take(tokenized.codes).to_pylist()
        assert [
            tokens[start:end]
            for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
        ] == list(map(tokenize, texts))


@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hash_sets = [
        set(hashes) for hashes in TokenizedTexts.of(pa.array(texts)).shingle_sets(width)
    ]
    shingle_sets = [
        brute_force.runs(brute_force.spaced_words(text), width) for text in texts
    ]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_spark_tokenizer_matches_regex_tokenizer(spark):
    docs_df = corpus.to_documents(documents(spark, EDGE_CASE_TEXTS))
    actual = collect_by_doc_id(
        docs_df.withColumn("words", alphanumeric_words("text")), "words"
    )
    assert actual == {
        doc_id: brute_force.alphanumeric_words(text)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", "first"),
        (1, "b", "second"),
        (1, None, "third"),
        (None, "c", "no id"),
        (2, None, None),
    ]
    deduplicated_df = corpus.deduplicate_by_id(
        spark.createDataFrame(rows, "doc_id long, text string, row string")
    )
    assert collect_by_doc_id(deduplicated_df, "text", "row") == {
        1: ("b", "second"),
        2: (None, None),
    }


def test_chunk_size_is_bounded_without_splitting_texts():
    texts = ["x" * length for length in (3, 3, 3, 50, 0, 3)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in pieces([pa.record_batch({"text": texts})], 8)
    ]
    assert sum(chunks, []) == texts and all(
        sum(map(len, chunk[1:])) < 8 for chunk in chunks
    )


def test_invalid_utf8_decodes_to_replacement_character():
    assert decode_texts(pa.array([b"a\xffb"]).view(pa.string())) == ["a\ufffdb"]


def test_join_ids_broadcasts_only_up_to_threshold(spark, monkeypatch):
    docs_df = spark.range(9).toDF("doc_id")
    ids_df = spark.range(3).toDF("doc_id")
    for threshold, expect_broadcast in ((3, True), (2, False)):
        monkeypatch.setattr(corpus, "BROADCAST_IDS", threshold)
        assert (
            "SortMergeJoin"
            not in physical_plan(corpus.join_ids(docs_df, ids_df, "left_semi"))
        ) == expect_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_ids_above_threshold_matches_plain_join_and_shuffles_few_rows(
    spark, monkeypatch, how
):
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "1 AS _block", "2 AS `odd.name`"
    )
    ids_df = spark.range(0, 5000, 50).selectExpr("id AS doc_id", "id % 3 AS label")
    results = []
    monkeypatch.setattr(corpus, "BROADCAST_IDS", 0)
    assert (
        count_shuffled_rows(
            spark,
            lambda: results.append(
                count_rows_by_value(corpus.join_ids(docs_df, ids_df, how))
            ),
        )
        < 300
    )
    assert results == [count_rows_by_value(docs_df.join(ids_df, "doc_id", how))]


def test_labelled_sample_drops_invalid_labels_and_respects_limit(spark):
    rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (4, 0),
        (5, 0),
        (99, 1),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id long, mark int")
    docs_df = spark.range(9).toDF("doc_id")
    assert collect_by_doc_id(
        corpus.labelled_sample(labels_df, "mark", docs_df, 9), "label"
    ) == {0: 1, 4: 0, 5: 0}
    assert corpus.labelled_sample(labels_df, "mark", docs_df, 2).count() == 2


def test_worker_cache_is_cleared_when_step_changes():
    def get_cached_for_step(step):
        tasks._release_memory(step)
        return tasks.get_worker_cached(object)

    first, reused, _, rebuilt = map(
        get_cached_for_step, ["packing", "packing", "indexing", "packing"]
    )
    assert first is reused and first is not rebuilt
