"""Encode texts as token ids using a ``tokenizers`` definition."""

from __future__ import annotations

import os
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerwatch.llm.tasks import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    to_byte_strings,
)

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_TEXT = 100


def default_tokenizer_file() -> str:
    """Return the URI of the byte-level BPE vocabulary in the local directory given by ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json."
        )
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"


class CachingEncoder:
    """An encoder that produces the same ids as tokenizing whole texts, but tokenizes each distinct word only once.

    A plain byte-level tokenizer never merges a visible character with the whitespace after it, so texts can be
    split there safely. Any other tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.content.split() != [token.content]
                for token in added_tokens
            )
        )
        # In a byte-level vocabulary, each character of a token represents one byte. Added tokens are plain text.
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            tokenizer.token_to_id(token.content): len(token.content.encode())
            for token in added_tokens
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)
        self._known = _entries([], [])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. Texts must be valid UTF-8."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            space_positions = np.flatnonzero(_is_space_or_newline(data))
            is_boundary[
                space_positions[_follows_visible_char(data, space_positions)]
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[boundaries.searchsorted(text_offsets)] // ID_TYPE.itemsize,
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. When the cache is full, evict all entries not in ``words``."""
        hit_indices = pc.index_in(self._known["word"], words)
        cache_hits = self._known.filter(hit_indices.is_valid())
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices := hit_indices.drop_null().to_numpy()] = False
        data, offsets = flatten_bytes(words)
        can_batch = (
            self._by_word
            & _is_space_or_newline(data[offsets[:-1]])
            & _follows_visible_char(data, offsets[1:])
        )
        batch_indices = np.flatnonzero(is_miss & can_batch)
        single_indices = np.flatnonzero(is_miss & ~can_batch)
        single_ids = [
            self._tokenized([word]).tobytes()
            for word in to_byte_strings(words.take(single_indices))
        ]
        new_entries = [
            _entries(
                words.take(batch_indices),
                self._tokenized_together(words.take(batch_indices)),
            )
        ]
        new_entries.append(_entries(words.take(single_indices), single_ids))
        self._known = pa.concat_tables(
            [
                cache_hits if self._known.nbytes > _MAX_CACHE_BYTES else self._known,
                *new_entries,
            ]
        )
        ids = pa.concat_tables([cache_hits, *new_entries])["ids"].combine_chunks()
        return ids.take(
            np.concatenate((hit_indices, batch_indices, single_indices)).argsort()
        )

    def _tokenized_together(self, words: pa.Array) -> pa.Array:
        """Batch-tokenize words that are safe to concatenate, then split the ids per word using token byte lengths."""
        data, offsets = flatten_bytes(words)
        ids = self._tokenized(
            [chunk.tobytes() for chunk in np.split(data, offsets[::_WORDS_PER_TEXT])]
        )
        id_offsets = (
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
            * ID_TYPE.itemsize
        )
        return unflatten_bytes(ids.view(np.uint8), id_offsets)

    def _tokenized(self, texts: list[bytes]) -> np.ndarray:
        ids = array("I")
        for text in texts:
            ids.fromlist(
                self._tokenizer.encode_batch_fast(
                    [text.decode()], add_special_tokens=False
                )[0].ids
            )
        return np.array(ids, ID_TYPE)


def _entries(words: Sequence, ids: Sequence) -> pa.Table:
    return pa.table(
        {
            "word": pa.array(words, pa.large_string()),
            "ids": pa.array(ids, pa.large_binary()),
        }
    )


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data == 0x0A)


def _follows_visible_char(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position follows visible ASCII or a two-byte UTF-8 character at or above U+00C0."""
    last_byte = data.take(positions - 1, mode="clip")
    lead_byte = data.take(positions - 2, mode="clip")
    return (last_byte > 0x20) & (last_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    ) & (last_byte >= 0x80)
