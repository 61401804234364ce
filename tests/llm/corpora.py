"""Small synthetic corpora for the tests."""

import random
from operator import itemgetter

import pyarrow as pa

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "words",
    "size",
    "count",
    "digest",
    "position",
    "rank",
    "segment",
    "row",
    "id",
)

EDGE_CASE_TEXTS = {
    -7: None,
    -6: "",
    -5: " \t\r\n\v\f ",
    -4: "one",
    -3: "ONE",
    -2: "Ünï\u00a0CÖDE İ \u212a 漢字 🙂 nul\0byte",
    2**62: None,
}


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(
        made_up_word(int(vocab_size ** rng.random())) for _ in range(num_words)
    )


def made_up_word(number):
    syllables = "ba de fi go hu ka le mi no ru".split()
    return "".join(syllables[int(digit)] for digit in str(number))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def documents(spark, texts):
    """The texts as a table with clashing columns, a row without an id, and the first rows repeated or outranked."""
    rows = list(texts.items())
    if rows:
        rows += [
            (None, "a row without an id"),
            *rows[:3],
            *((doc_id, None) for doc_id, _ in rows[:2]),
        ]
    ids, values = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(values, pa.string()),
    }
    extra_columns = {
        name: pa.array(["x", None] * len(rows), pa.string())[: len(rows)]
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(extra_columns | columns)).coalesce(3)


def collect_by_doc_id(df, *columns):
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: itemgetter(*columns)(row) for row in rows}
