import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerwatch.storage import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
)

BENCHMARK_ITEM = "this question with its answer belongs to a made up benchmark and must never be trained on"
TOXIC_IDS = range(0, 100, 5)


@pytest.fixture(scope="module")
def texts():
    # The insult is synthetic test data.
    texts = {
        doc_id: generate_text(doc_id, 80) + " idiot" * (doc_id in TOXIC_IDS)
        for doc_id in range(100)
    }
    injected = {
        200: f"{generate_text(200, 40)} 1d10t",
        201: texts[1],
        202: apply_random_edits(texts[2], 1, 1),
    }
    return (
        texts
        | injected
        | {
            203: f"{generate_text(203, 90)} {BENCHMARK_ITEM}",
            204: generate_text(204, 20_000),
        }
        | EDGE_CASE_TEXTS
    )


@pytest.fixture
def data_dir(tmp_path):
    labels = {
        "doc_id": range(100),
        "toxic": [int(doc_id in TOXIC_IDS) for doc_id in range(100)],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_preserves_the_rest(
    spark, texts, data_dir
):
    dropped_by_stage = [{*TOXIC_IDS, 200}, {1, -7, -6}, {202, -3}, {203}]
    docs_df, expected = documents(spark, texts), dict(texts)
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        result_df = materialize(stage(spark, docs_df, data_dir), name)
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        assert (
            result_df.dtypes == docs_df.dtypes
            and collect_by_doc_id(result_df, "text") == expected
        )
        docs_df = result_df.union(result_df.filter("doc_id = 3"))
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert (
        collect_by_doc_id(chunks_df.filter("start = 0"), "start").keys()
        == expected.keys()
    )


def test_pipeline_handles_empty_input(spark, data_dir):
    documents(spark, {}).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).select("sequence_id", "ids").isEmpty()
