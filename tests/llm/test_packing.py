import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from ledgerwatch.llm.packing import (
    Chunk,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from ledgerwatch.llm.tokens import ID_TYPE, CachingEncoder, default_tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [*"a1é漢 \n\t'.\u00a0\u0085\u3000🙂", "'s", "  ", "word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file().removeprefix("file://"))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return CachingEncoder(tokenizer.to_str())


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_tokenizer_with_normalizer_falls_back_to_full_text_encoding(tokenizer):
    strip_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    strip_tokenizer.normalizer = normalizers.Strip()
    ids, _ = CachingEncoder(strip_tokenizer.to_str()).encode(
        pa.array([" two words ", ""])
    )
    assert ids.tolist() == tokenizer.encode("two words").ids


def test_every_placement_minimises_the_sum_of_squared_level_counts():
    packer = SumOfSquaresPacker(capacity=12, max_open=1000)
    rng = random.Random(1)

    def placement_cost(level, size):
        counts = Counter(dict(enumerate(packer.levels)))
        counts.update({level: -1, level + size: 1})
        return sum(counts[fill_level] ** 2 for fill_level in range(1, 12))

    for doc_id in range(500):
        size = rng.randint(1, 12)
        min_cost = min(
            placement_cost(level, size)
            for level in range(13 - size)
            if not level or packer.levels[level]
        )
        list(packer.add(Chunk(doc_id, size, 0, np.zeros(size))))
        assert (packer.levels**2).sum() == min_cost


def test_oversized_pairs_are_split_to_fill_windows_within_max_open():
    packer, windows = SumOfSquaresPacker(capacity=10, max_open=5), []
    for doc_id in range(101):
        windows += packer.add(Chunk(doc_id, 7, 0, np.zeros(7)))
        assert min(doc_id + 1, 4) <= packer.levels.sum() <= 5
    windows += packer.finish()
    assert Counter(sum(len(chunk.ids) for chunk in window) for window in windows) == {
        10: 70,
        7: 1,
    }


def test_packed_chunks_reconstruct_documents_and_fill_sequences(spark, tokenizer):
    texts = (
        {doc_id: generate_text(doc_id, doc_id * 7) for doc_id in range(60)}
        | {99: generate_text(0, 30_000)}
        | EDGE_CASE_TEXTS
    )
    packed_df = pack_documents(
        documents(spark, texts), default_tokenizer_file(), capacity=256
    )
    rows = packed_df.toArrow().to_pylist()

    restored = defaultdict(list)
    sequences = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: row["start"]):
        assert (
            row["start"] == len(restored[row["doc_id"]])
            and 4 * row["length"] == len(row["ids"]) > 0
        )
        restored[row["doc_id"]] += np.frombuffer(row["ids"], ID_TYPE).tolist()
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    assert restored == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(texts, encodings)
    }
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert 4 * row["offset"] == len(sequences[row["sequence_id"]])
        assert row["doc_tokens"] == len(restored[row["doc_id"]])
        sequences[row["sequence_id"]] += row["ids"]
    assert (
        max(map(len, sequences.values())) == 1024
        and sum(len(ids) < 1024 for ids in sequences.values()) <= 3
    )

    for sequence in (
        assemble_sequences(packed_df, capacity=256, pad_id=7).toArrow().to_pylist()
    ):
        padding = 0 if sequence["length"].bit_count() == 1 else 256 - sequence["length"]
        assert (
            sequence["ids"]
            == sequences[sequence["sequence_id"]] + b"\7\0\0\0" * padding
        )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, {}), default_tokenizer_file()).isEmpty()
