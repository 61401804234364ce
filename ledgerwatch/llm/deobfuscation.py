"""Restore words obfuscated by leetspeak, spacing or repetition, using a noisy-channel model.

Each character in a suspicious span can be kept, replaced by a letter or deleted, each at a channel cost.
Viterbi decoding finds the output that minimises the sum of the channel cost and the surprisal under a
character language model trained on the whole corpus.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerwatch.llm.tasks import (
    Columns,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    pieces,
    decode_texts,
)
from ledgerwatch.llm.words import WHITESPACE_BYTE_MAP
from ledgerwatch.operators.aggregates import aggregate_by_key

# The model's alphabet is a-z, one symbol for any other letter, and one for a word boundary.
_OTHER_LETTER, _GAP, _SYMBOLS = 26, 27, 28
_NGRAM_ORDER = 4
_CONTINUATION_BYTE = 255
_BYTE_SYMBOLS = np.select(
    [
        (WHITESPACE_BYTE_MAP >= ord("a")) & (WHITESPACE_BYTE_MAP <= ord("z")),
        WHITESPACE_BYTE_MAP < 0x80,
        WHITESPACE_BYTE_MAP < 0xC0,
    ],
    [WHITESPACE_BYTE_MAP.astype(int) - ord("a"), _GAP, _CONTINUATION_BYTE],
    _OTHER_LETTER,
).astype(np.uint8)

# Letters that each digit or symbol commonly replaces; an asterisk is a wildcard for any letter.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "*": ascii_lowercase,
}
_SEPARATORS = " *-./_"

# Channel costs, in nats.
_SUBSTITUTED = 1.5
_KEPT_SIGN = 6.0
_DROPPED_REPEAT = 0.3
_DROPPED_SPACING = 0.3
_DROPPED_JOINT = 4.0
_BEAM_WIDTH = 32

_OBFUSCATION_PATTERN = re.compile(
    r"""(?<![\w!$*+.@|-]) (?:
          (?:[\w!$+@|](?:[ ][ ]?|/)){2,} [\w$+@|] (?![\w$@])
        | (?=[\w!$*+.@|-]*? (?: ([^\W\d])(?:\1\1|[\d$@]) | [\d!$*+.@|_-][^\W\d_] | (?:([a-z])\2){3} ))
          [\w!$*+.@|-]*[\w$@]
        | (?P<exclamations> (?:!(?:[ ][ ]?|/))+ )  # No word, but matching it spares a new attempt from each sign.
    )""",
    re.VERBOSE,
)
# A broader prefilter that runs in Arrow, so nearly all words skip the pattern above.
_DOUBLED_LETTERS_PATTERN = (
    f"(?:{'|'.join(2 * letter for letter in ascii_lowercase)}){{3}}"
)
_PREFILTER_PATTERN = "|".join(
    [
        r"[\p{Nd}!$*+@|_-]|\.[\pL\pN]|[ /]\S(?: +|/)\S|[^\x00-\x7F]{3}",
        _DOUBLED_LETTERS_PATTERN,
    ]
    + [3 * letter for letter in ascii_lowercase]
)


def count_character_ngrams(docs: DataFrame) -> np.ndarray:
    """Count character 4-grams across all texts. The size of the result depends only on the alphabet."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
        for batch in pieces(batches):
            data, offsets = flatten_bytes(batch["text"])
            pad_positions = np.concatenate(
                (np.repeat(offsets[:-1], _NGRAM_ORDER - 1), offsets[1:])
            )
            symbols = np.insert(_BYTE_SYMBOLS[data], pad_positions, _GAP)
            symbols = symbols[symbols != _CONTINUATION_BYTE]
            ngram_ids = symbols.astype(np.int32)
            for shift in range(1, _NGRAM_ORDER):
                ngram_ids = ngram_ids[:-1] * _SYMBOLS + symbols[shift:]
            counts += np.bincount(ngram_ids, minlength=len(counts))
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = aggregate_by_key(
        map_batches(docs, count_partition, "run int, count long"),
        ["run"],
        count="sum(count)",
    ).toArrow()
    counts = np.bincount(
        totals["run"].to_numpy(), totals["count"].to_numpy(), _SYMBOLS**_NGRAM_ORDER
    )
    counts = counts.reshape((_SYMBOLS,) * _NGRAM_ORDER)
    counts[..., _GAP, _GAP] = 0
    return counts


def build_character_model(counts: np.ndarray) -> list[np.ndarray]:
    """Build Witten-Bell smoothed surprisal tables, in nats. Entry ``n`` is conditioned on ``n`` preceding symbols."""
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    surprisals = []
    for order in range(1, _NGRAM_ORDER + 1):
        ngram_counts = counts.sum(tuple(range(_NGRAM_ORDER - order)))
        num_successors = np.maximum((ngram_counts > 0).sum(-1, keepdims=True), 1)
        probs = (ngram_counts + num_successors * probs) / (
            ngram_counts.sum(-1, keepdims=True) + num_successors
        )
        surprisals.append(-np.log(probs).astype(np.float32))
    return surprisals


def _char_to_symbol(char: str) -> int:
    return (
        ord(char) - ord("a")
        if "a" <= char <= "z"
        else _OTHER_LETTER if char.isalpha() else _GAP
    )


def _build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate outputs for each character, with their channel costs."""
    is_spaced_out = not re.search(f"[^{re.escape(_SEPARATORS)}]{{2}}", span)
    min_run_length = 2 if re.search(_DOUBLED_LETTERS_PATTERN, span) else 3
    for pos, char in enumerate(span):
        candidates = [(char, _KEPT_SIGN if char in LOOKALIKES else 0.0)]
        candidates += [(letter, _SUBSTITUTED) for letter in LOOKALIKES.get(char, "")]
        if char in _SEPARATORS:
            candidates.append(
                ("", _DROPPED_SPACING if is_spaced_out else _DROPPED_JOINT)
            )
        elif (
            pos
            and char == span[pos - 1]
            and char * min_run_length in span[max(pos - 2, 0) : pos + 2]
        ):
            candidates.append(("", _DROPPED_REPEAT))
        yield candidates


class Decoder:
    """Deobfuscates texts using a model from ``build_character_model``."""

    def __init__(self, surprisals: list[np.ndarray]) -> None:
        self._surprises = surprisals
        self._remembered = lru_cache(maxsize=100_000)(self.decode)

    def _step(
        self, state: tuple[int, ...], symbol: int
    ) -> tuple[tuple[int, ...], float]:
        """Return the next state and the symbol's surprisal. A word boundary resets the context; repeats cost nothing."""
        if symbol == _GAP == state[-1]:
            return state, 0.0
        ngram = (*state, symbol)
        return (
            (_GAP,) if symbol == _GAP else ngram[1 - _NGRAM_ORDER :]
        ), self._surprises[len(state)].item(ngram)

    def decode(self, span: str) -> str:
        """Return the most likely decoding of a lower-case span. Only wildcards create more states than the beam holds.

        Ties between paths into a state go to the first path, and the unchanged character is tried first.
        """
        paths: dict[tuple[int, ...], tuple[float, tuple | None]] = {
            (_GAP,): (0.0, None)
        }
        for candidates in _build_lattice(span):
            next_paths = {}
            for output, channel_cost in candidates:
                symbol = _char_to_symbol(output) if output else None
                for state, (cost, backpointer) in paths.items():
                    next_state, surprisal = (
                        self._step(state, symbol) if output else (state, 0.0)
                    )
                    if (
                        next_state not in next_paths
                        or cost + channel_cost + surprisal < next_paths[next_state][0]
                    ):
                        next_paths[next_state] = cost + channel_cost + surprisal, (
                            backpointer,
                            output,
                        )
            paths = next_paths
            if len(paths) > _BEAM_WIDTH:
                paths = dict(
                    heapq.nsmallest(
                        _BEAM_WIDTH, paths.items(), key=lambda path: path[1][0]
                    )
                )
        backpointer = paths[
            min(paths, key=lambda state: paths[state][0] + self._step(state, _GAP)[1])
        ][1]
        letters = []
        while backpointer:
            backpointer, output = backpointer
            letters.append(output)
        return "".join(reversed(letters))

    def _replacement(self, match: re.Match) -> str:
        if match["exclamations"]:
            return match[0]
        span = match[0].lower()
        decoded = self._remembered(span) if len(span) <= 64 else self.decode(span)
        return match[0] if decoded == span else decoded

    def restore(self, texts: pa.Array) -> pa.Array:
        """Replace obfuscated words with their lower-case decodings, leaving all other text unchanged.

        Texts are split at spaces that no obfuscated word can span, so each distinct chunk is processed once.
        """
        data, offsets = flatten_bytes(texts)
        spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
        prev_bytes = data[spaces - 1]
        follows_word = (
            (_BYTE_SYMBOLS[data[spaces - 2]] < _OTHER_LETTER)
            & (prev_bytes < 0x80)
            & (prev_bytes != ord(" "))
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = True
        is_split[spaces[follows_word & ~is_split[spaces - 1]]] = True
        chunks = unflatten_bytes(
            data, split_points := np.flatnonzero(is_split)
        ).dictionary_encode()
        is_candidate = pc.match_substring_regex(
            chunks.dictionary, _PREFILTER_PATTERN, ignore_case=True
        )
        originals = decode_texts(chunks.dictionary.filter(is_candidate))
        decoded = pa.array(
            [_OBFUSCATION_PATTERN.sub(self._replacement, chunk) for chunk in originals],
            pa.large_string(),
        )
        restored, chunk_offsets = flatten_bytes(
            pc.replace_with_mask(chunks.dictionary, is_candidate, decoded).take(
                chunks.indices
            )
        )
        return unflatten_bytes(
            restored, chunk_offsets[split_points.searchsorted(offsets)]
        )
