"""Vectorized decryption of the traditional ZIP cipher (ZipCrypto) across many archive members.

The key for each byte depends on the preceding bytes, so a single member cannot be vectorized. Members are
independent of each other, though, so each step decrypts one byte of every member.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INITIAL_KEYS = (0x12345678, 0x23456789, 0x34567890)
_CRC_TABLE = np.array(
    [~zlib.crc32(bytes([byte]), 0xFFFFFFFF) & 0xFFFFFFFF for byte in range(256)],
    np.uint32,
)


def decrypt_vectorized(
    ciphertexts: Sequence[bytes | memoryview], password: bytes
) -> list[memoryview]:
    """Decrypt members that share a password. They must be sorted longest first; the longest takes one step per byte."""
    lengths = np.array([len(ciphertext) for ciphertext in ciphertexts], np.int64)
    ends = np.cumsum(lengths)
    data = np.frombuffer(bytearray().join(ciphertexts), np.uint8)
    keys = [np.full(len(ciphertexts), key, np.uint32) for key in _INITIAL_KEYS]
    for byte in password:
        keys = _update_keys(keys, byte)

    offsets, active_count = ends - lengths, len(ciphertexts)
    for step in range(lengths.max(initial=0)):
        while lengths[active_count - 1] <= step:
            active_count -= 1
        offsets, keys = offsets[:active_count], [key[:active_count] for key in keys]
        mask = keys[2] | 2
        data[offsets] = plaintext = data[offsets] ^ (mask * (mask ^ 1) >> 8).astype(
            np.uint8
        )
        keys = _update_keys(keys, plaintext)
        offsets += 1
    return [data[end - length : end].data for end, length in zip(ends, lengths)]


def _update_keys(
    keys: list[np.ndarray], plaintext: np.ndarray | int
) -> list[np.ndarray]:
    key0 = _crc_step(keys[0], plaintext)
    key1 = (keys[1] + (key0 & 0xFF)) * 134775813 + 1
    return [key0, key1, _crc_step(keys[2], key1 >> 24)]


def _crc_step(crc: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return (crc >> 8) ^ _CRC_TABLE.take((crc ^ byte) & 0xFF)
