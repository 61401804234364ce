"""Character-level Markov models of random strings and ordinary identifiers, trained and scored entirely in Spark.

A state is the previous character plus the class of the one before it: upper- or lowercase vowel or consonant,
digit or symbol. This is enough to detect consonant clusters and frequent case changes, while its 33,000
transitions can be estimated from a small sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import to_documents, bounded_sample, join_ids
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.storage import stored_result

ALPHABET = ascii_letters + digits + "+/_.=-"
START = "^"

# Each context is smoothed with the next lower-order estimate, weighted by PRIOR_COUNT + PRIOR_SHARE * context count.
PRIOR_COUNT, PRIOR_SHARE = 10.0, 0.25

# Weights are stored as integer millionths of a nat, so their sums do not depend on row order.
_WEIGHT_PRECISION = 1e-6

# Common words in source code identifiers. They keep the identifier model useful on a corpus that contains no code.
CODE_WORDS = """
    abstract access account adapter address application array async attribute backup balance binary block bucket buffer
    builder by cache callback change check child class click client column command config connection content context
    controller copy count create current customer data database debug default delete display document download element
    empty enable error event example exception execute export factory fetch field file filter find first format from
    function get global graph group handler hash header height helper http id image index input insert instance is item
    job json key label layout length library limit list load local lock login manager map max message method min module
    name network next node null number object offset option order output package page parse path payload point policy
    product project property proxy public query queue read record remove request resource response result row schema
    search server service session set size socket source split start status stream string switch symbol system table
    target task test text thread timeout to type update url user util validate value vector version view width window
    with worker write zone""".split()

_TO_UPPER_ARGS = f"'{ascii_lowercase}', '{ascii_uppercase}'"
_TO_LOWER_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"

# SQL expressions that build an identifier or placeholder from the ``phrase``, ``capitalised`` and ``number`` columns.
_IDENTIFIER_STYLES = (
    "replace(phrase, ' ')",
    "replace(phrase, ' ', '_')",
    "replace(phrase, ' ', '-')",
    "replace(phrase, ' ', '.')",
    "'/' || replace(phrase, ' ', '/')",
    "capitalised",
    "left(phrase, 1) || substring(capitalised, 2)",
    f"translate(replace(phrase, ' ', '_'), {_TO_UPPER_ARGS})",
    "capitalised || number % 100",
    "replace(phrase, ' ', '_') || '_' || number % 10000",
    "number % 10000 || '-' || number DIV 10000",
    "repeat(substring('-_/+0xX', 1 + number % 7, 1), 12)",
)
# SQL expressions that encode the ``digest`` column as a random-looking string.
_RANDOM_STYLES = (
    "hex(digest)",
    f"translate(hex(digest), {_TO_LOWER_ARGS})",
    "base64(digest)",
    "translate(base64(digest), '+/', '-_')",
    "translate(base64(digest), '+/', '')",
    f"translate(translate(base64(digest), '+/', ''), {_TO_UPPER_ARGS})",
    f"translate(translate(base64(digest), '+/', ''), {_TO_LOWER_ARGS})",
)


def shape_of(char: str) -> str:
    if char.isalpha():
        shape = "a" if char.lower() in "aeiouy" else "b"
        return shape.upper() if char.isupper() else shape
    return char if char == START else "0" if char.isdigit() else "_"


def _char_class(char: Column) -> Column:
    return F.translate(char, ALPHABET, "".join(map(shape_of, ALPHABET)))


def _explode_transitions(df: DataFrame, string_column: str) -> DataFrame:
    """Explode a string column into one row per character, with its transition (state plus character) in ``step``."""
    cleaned = F.regexp_replace(string_column, f"[^{ALPHABET}]", "")
    trigrams = F.regexp_extract_all(
        F.concat(F.lit(2 * START), cleaned), F.lit("(?=(...))"), 1
    )
    exploded = df.withColumn("step", F.explode_outer(trigrams)).drop(string_column)
    return exploded.withColumn(
        "step",
        F.concat(_char_class(F.substring("step", 1, 1)), F.substring("step", 2, 2)),
    )


def _enumerate_transitions(spark: SparkSession) -> DataFrame:
    transitions = spark.range(1, numPartitions=1).select(F.lit("").alias("step"))
    for symbols in (
        "".join(dict.fromkeys(map(shape_of, START + ALPHABET))),
        START + ALPHABET,
        ALPHABET,
    ):
        transitions = transitions.selectExpr(
            "step", f"explode(split('{symbols}', '')) AS next"
        ).selectExpr("step || next AS step")
    return transitions


def _smoothed_probability(count_column: str) -> Column:
    """Estimate a transition's probability by interpolating a uniform prior with three increasingly specific contexts."""
    prev_char = F.substring("step", 2, 1)
    next_char = F.substring("step", 3, 1)
    probability = F.lit(1 / len(ALPHABET))
    for context in (_char_class(prev_char), prev_char, F.substring("step", 1, 2)):
        transition_count = F.sum(count_column).over(
            Window.partitionBy(context, next_char)
        )
        context_count = F.sum(count_column).over(Window.partitionBy(context))
        prior_weight = PRIOR_COUNT + PRIOR_SHARE * context_count
        probability = (transition_count + prior_weight * probability) / (
            context_count + prior_weight
        )
    return probability


@dataclass(frozen=True)
class MarkovModels:
    """Log-likelihood ratios of the random model to the identifier model for every possible transition (``step``)."""

    weights: DataFrame

    def log_ratios(
        self, df: DataFrame, string_column: str, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return ``key_columns`` and each string's ``log_ratio`` in nats, which is positive if the string looks random.

        ``key_columns`` must uniquely identify a row. Characters outside the alphabet are skipped, and null or empty
        strings score 0. The cost is linear in string length, and the broadcast size is bounded by the alphabet.
        """
        transitions = _explode_transitions(
            df.select(*key_columns, string_column), string_column
        ).join(F.broadcast(self.weights), "step", "left")
        return aggregate_by_key(
            transitions,
            key_columns,
            log_ratio=F.zeroifnull(F.sum("weight")) * _WEIGHT_PRECISION,
        )


@stored_result
def _weights(samples: DataFrame) -> DataFrame:
    one_hot_samples = samples.selectExpr(
        "string", "int(label = 1) AS random", "int(label = 0) AS ordinary"
    )
    transitions = _explode_transitions(one_hot_samples, "string")
    zero_counts = _enumerate_transitions(samples.sparkSession).selectExpr(
        "step", "0 AS random", "0 AS ordinary"
    )
    counts = aggregate_by_key(
        transitions.dropna().unionByName(zero_counts),
        ["step"],
        random="sum(random)",
        ordinary="sum(ordinary)",
    )
    weight = F.round(
        F.log(_smoothed_probability("random") / _smoothed_probability("ordinary"))
        / _WEIGHT_PRECISION
    ).cast("long")
    return counts.repartition(1).select("step", weight.alias("weight"))


def train_markov_models(samples: DataFrame) -> MarkovModels:
    """Train both models on any number of rows with a ``string`` and a ``label`` (1 for random, 0 for ordinary).

    Rows with a null, an empty string or any other label are ignored. A model with no samples is uniform.
    """
    return MarkovModels(_weights(samples))


def generate_labelled_strings(
    docs: DataFrame, max_documents: int = 1000, max_phrases: int = 20_000
) -> DataFrame:
    """Generate synthetic labelled training samples from an unlabelled corpus.

    Up to ``max_phrases`` three-word phrases sampled from ``max_documents`` documents, plus ``max_phrases`` built from
    ``CODE_WORDS``, are formatted as identifiers. Their digests, in common API key encodings, are the random strings.
    """
    docs = to_documents(docs)
    sampled_docs = join_ids(
        docs, bounded_sample(docs.select("doc_id"), max_documents), "left_semi"
    )
    phrase_matches = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)[a-z]++ [a-z]++ [a-z]++(?!\S)"), 0
    )
    phrases = bounded_sample(
        sampled_docs.select(F.explode(phrase_matches).alias("phrase")).distinct(),
        max_phrases,
    )
    code_words = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    sampled_words = [
        code_words[F.pmod(F.hash("id", F.lit(position)), F.lit(len(CODE_WORDS)))]
        for position in range(3)
    ]
    phrases = phrases.union(
        docs.sparkSession.range(max_phrases).select(F.concat_ws(" ", *sampled_words))
    )

    def build_sample(styles: Sequence[str], label: int) -> Column:
        formatted = F.elt(
            F.pmod(F.hash("phrase"), F.lit(len(styles))) + 1, *map(F.expr, styles)
        )
        return F.struct(formatted.alias("string"), F.lit(label).alias("label"))

    capitalise_sql = (
        f"word -> translate(left(word, 1), {_TO_UPPER_ARGS}) || substring(word, 2)"
    )
    style_inputs = phrases.selectExpr(
        "phrase",
        f"array_join(transform(split(phrase, ' '), {capitalise_sql}), '') AS capitalised",
        "crc32(phrase) AS number",
        "unhex(left(sha2(phrase, 256), 42)) AS digest",
    )
    return style_inputs.select(
        F.inline(
            F.array(
                build_sample(_IDENTIFIER_STYLES, 0), build_sample(_RANDOM_STYLES, 1)
            )
        )
    )
