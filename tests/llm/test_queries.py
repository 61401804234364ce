"""Test the built-in queries on the sample tables against SQL specifications, brute force and held-out labels."""

from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ledgerwatch.llm import queries
from ledgerwatch.llm.notices import FAMILY_PHRASES
from ledgerwatch.llm.tokens import default_tokenizer_file
from ledgerwatch.specs import get_specification_sql
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id
from tests.support import count_rows_by_value, collect_sorted_rows


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


def column(data_dir, table, name):
    return dict(
        collect_sorted_rows(
            pq.read_table(f"{data_dir}/{table}.parquet"), "doc_id", name
        )
    )


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.benchmark_overlap, queries.near_copies]
)
def test_query_matches_specification(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(
            get_specification_sql(query.__name__)
        ).to_arrow_table()
    actual = query(spark, sample_dir)
    assert actual.columns == expected.column_names and count_rows_by_value(
        actual
    ) == count_rows_by_value(expected)


def test_repeated_passages_match_brute_force(spark, small_dir):
    expected = brute_force.remove_repeated_spans(
        column(small_dir, "documents", "text"), 400
    )
    assert collect_by_doc_id(
        queries.repeated_passages(spark, small_dir),
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == {
        doc_id: (
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in expected.items()
    }


def test_packed_chunk_checksums_match_tokenizer_output(spark, small_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer_file().removeprefix("file://"))
    texts = column(small_dir, "documents", "text")
    ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    chunks = collect_sorted_rows(
        queries.packed_sequences(spark, small_dir),
        "doc_id",
        "start",
        "length",
        "ids_crc32",
    )
    assert sum(length for _, _, length, _ in chunks) == sum(map(len, ids.values()))
    for doc_id, start, length, checksum in chunks:
        assert checksum == crc32(
            np.array(ids[doc_id][start : start + length], "<u4").tobytes()
        )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = column(sample_dir, "documents", "text")
    train_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 != 2}
    expected = brute_force.compute_unigram_scores(texts, train_ids)
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert collect_by_doc_id(scores_df, "n_tokens", "n_known", "base_score") == {
        doc_id: pytest.approx(expected[doc_id]) for doc_id in texts
    }
    held_out = collect_by_doc_id(
        scores_df.filter("held_out"), "score", "base_score", "train_tokens"
    )
    assert held_out.keys() == texts.keys() - train_ids
    assert {tokens for _, _, tokens in held_out.values()} == {
        sum(expected[doc_id][0] for doc_id in train_ids)
    }
    assert sum(
        score > base_score for score, base_score, _ in held_out.values()
    ) > 0.85 * len(held_out)


@pytest.mark.parametrize(
    ("query", "label", "rare", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 0, 5, 0),
        (queries.toxicity_scores, "toxic", 1, 3, 1),
    ],
)
def test_minority_class_recall_and_precision_on_held_out_documents(
    spark, data_root, query, label, rare, folds, fold
):
    labels = column(data_root / "sf0.1", "labels", label)
    predicted = collect_by_doc_id(
        query(spark, str(data_root / "sf0.1")).filter("held_out"), "predicted"
    )
    assert all(crc32(str(doc_id).encode()) % folds == fold for doc_id in predicted)
    true_ids, predicted_ids = (
        {
            doc_id
            for doc_id in predicted.keys() & labels.keys()
            if classes[doc_id] == rare
        }
        for classes in (labels, predicted)
    )
    assert len(true_ids & predicted_ids) >= 0.9 * len(true_ids) and len(
        true_ids & predicted_ids
    ) >= 0.97 * len(predicted_ids)


def test_license_mentions_count_every_family_phrase(spark, sample_dir):
    phrases = {template.label: template.text.split() for template in FAMILY_PHRASES}
    matches = brute_force.find_phrase_matches(
        column(sample_dir, "documents", "text"), phrases
    )
    mentions_df = queries.license_mentions(spark, sample_dir).filter("n_base > 0")
    actual = collect_by_doc_id(
        mentions_df, "n_base", "first_word", "last_word", "base_labels"
    )
    assert actual.keys() == {match[0] for match in matches} != set()
    for doc_id, stats in actual.items():
        labels, starts = zip(*(match[1:3] for match in matches if match[0] == doc_id))
        assert stats == (
            len(starts),
            min(starts),
            max(starts),
            ",".join(sorted(set(labels))),
        )
