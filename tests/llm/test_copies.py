import random
from collections import Counter
from hashlib import sha256

from ledgerwatch.llm import copies
from ledgerwatch.llm.cuckoo import CuckooFilter, DigestIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


def digest(value):
    return sha256(str(value).encode()).digest()


def test_cuckoo_filter_matches_counter_across_inserts_deletes_and_resizes():
    cuckoo = CuckooFilter(buckets=1)
    expected_counts = Counter()
    rng = random.Random(1)
    for step in range(20_000):
        key = digest(rng.randrange(3000))
        delta = rng.choice([1, 1, 2, -1, -3])
        cuckoo.change(key, delta)
        expected_counts[key] = max(expected_counts[key] + delta, 0)
        assert cuckoo.copies(key) == expected_counts[key]
        if step % 5000 == 0:
            cuckoo = CuckooFilter.from_bytes(cuckoo.to_bytes())
    assert dict(cuckoo.items()) == +expected_counts
    assert len(+expected_counts) <= 4 * cuckoo.buckets <= 4 * len(+expected_counts)


def test_cuckoo_filter_distinguishes_keys_with_same_fingerprint_and_buckets():
    cuckoo, (key_a, key_b) = CuckooFilter(), (
        bytes(31) + bytes([last_byte]) for last_byte in (1, 2)
    )
    cuckoo.change(key_a, 1)
    cuckoo.change(key_b, -1)
    assert (cuckoo.copies(key_a), cuckoo.copies(key_b)) == (1, 0)


def test_digest_index_tracks_live_digests_across_inserts_and_deletes(spark):
    def make_digests_df(values):
        return spark.createDataFrame(
            [(None,), *((digest(value),) for value in values)], "digest binary"
        ).coalesce(2)

    after_insert = DigestIndex.empty(spark, expected_digests=400_000).insert(
        make_digests_df([*range(500), 1, 1])
    )
    after_delete = after_insert.delete(make_digests_df([0, 1, "never inserted"]))
    assert dict(
        after_delete.lookup(make_digests_df([0, 1, 2, 2, "absent"])).collect()
    ) == {digest(1): 2, digest(2): 1}
    assert (
        after_insert.shards,
        after_insert.live().count(),
        after_delete.live().count(),
    ) == (4, 500, 499)


def test_groups_only_exact_duplicates_and_keeps_largest_id(spark):
    long_text = generate_text(1, 30_000)
    texts = {
        0: long_text,
        1: long_text,
        2: long_text + " ",
        3: "one",
        **dict.fromkeys(range(10, 400), "everywhere"),
        **EDGE_CASE_TEXTS,
    }
    groups = {
        doc_id: [
            other_id
            for other_id in texts
            if (texts[other_id] or "") == (texts[doc_id] or "")
        ]
        for doc_id in texts
    }
    assert collect_by_doc_id(
        copies.exact_copy_groups(documents(spark, texts)),
        "keep_id",
        "group_size",
        "kept",
        "digest",
    ) == {
        doc_id: (
            max(group),
            len(group),
            doc_id == max(group),
            digest(texts[doc_id] or ""),
        )
        for doc_id, group in groups.items()
    }


def test_digest_collision_does_not_merge_different_texts(spark, monkeypatch):
    constant_digest_expr = "unhex(sha2('', 256)) AS digest"
    monkeypatch.setattr(
        copies,
        "text_digests",
        lambda docs: docs.selectExpr("doc_id", constant_digest_expr),
    )
    assert collect_by_doc_id(
        copies.exact_copy_groups(documents(spark, {1: "a", 2: "b", 3: "a"})), "keep_id"
    ) == {1: 3, 2: 2, 3: 3}


def test_empty_input_returns_no_rows(spark):
    assert copies.exact_copy_groups(documents(spark, {})).isEmpty()
