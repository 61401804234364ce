"""Read delivered files, zipped or plain, as numbered lines of bytes.

This is the only Python that runs on executors, because Spark cannot open password-protected archives.
It only unzips files and splits lines; field parsing, validation and encryption happen in the JVM.
"""

from __future__ import annotations

import codecs
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ledgerwatch.sources.zip_cipher import decrypt_vectorized

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

END_OF_FILE = 0
"""The ``line_no`` of the sentinel row that ends each file. It has a null ``line`` and carries the ``unreadable`` flag."""

_LINES_PER_BATCH = 20_000
_MAX_GROUP_BYTES = 16 << 20
# Break-even point: one vectorized step costs about as much as decrypting this many bytes with zipfile.
_MIN_VECTORIZED_STREAMS = 16
_ENCRYPTED, _SIZES_FOLLOW = 0x01, 0x08
_LOCAL_HEADER_FORMAT = "<26xHH"
_CIPHER_HEADER_BYTES = 12
# Errors that zipfile raises for corrupt data, a missing member, a wrong password or an unsupported cipher.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    ValueError,
    LookupError,
    RuntimeError,
    struct.error,
)

_Opener = Callable[[], io.BufferedIOBase] | None
"""A callable that opens a file's data, or None if the archive's directory is corrupt or lacks the member."""


class ArchiveAccess(NamedTuple):
    password: str
    member: str | None = None


class _ArchiveMember:
    """An archive's data member. zipfile decrypts it on read unless ``unlocked`` has already supplied the plaintext."""

    def __init__(self, content: bytes, access: ArchiveAccess):
        self.password = access.password.encode()
        self._file = io.BytesIO(content)
        self._archive = zipfile.ZipFile(self._file)
        self._info = info = (
            self._archive.getinfo(access.member)
            if access.member
            else self._archive.infolist()[0]
        )
        name_and_extra_length = sum(
            struct.unpack_from(_LOCAL_HEADER_FORMAT, content, info.header_offset)
        )
        self._start = (
            info.header_offset
            + struct.calcsize(_LOCAL_HEADER_FORMAT)
            + name_and_extra_length
        )
        self.sealed = memoryview(content)[
            self._start : self._start + info.compress_size
        ]

    def can_unlock(self) -> bool:
        info = self._info
        is_complete = (
            info.header_offset >= 0
            and _CIPHER_HEADER_BYTES <= len(self.sealed) == info.compress_size
        )
        return is_complete and bool(info.flag_bits & _ENCRYPTED and self.password)

    def unlocked(self, plaintext: memoryview) -> None:
        """Rewrite the member in place as unencrypted, keeping its end offset. A wrong password is left to zipfile."""
        info = self._info
        hour, minute = info.date_time[3:5]
        check_byte = (
            hour << 3 | minute >> 3
            if info.flag_bits & _SIZES_FOLLOW
            else info.CRC >> 24
        )
        if plaintext[_CIPHER_HEADER_BYTES - 1] == check_byte:
            header = self._file.getvalue()[info.header_offset : self._start]
            info.header_offset += _CIPHER_HEADER_BYTES
            self._file.seek(info.header_offset)
            self._file.write(header + plaintext[_CIPHER_HEADER_BYTES:])
            info.flag_bits &= ~_ENCRYPTED
            info.compress_size -= _CIPHER_HEADER_BYTES

    def open(self) -> io.BufferedIOBase:
        return io.BufferedReader(
            self._archive.open(self._info, pwd=self.password), 1 << 16
        )


def read_lines(files_df: DataFrame, archives: Mapping[str, ArchiveAccess]) -> DataFrame:
    """Explode each file's ``content`` into rows of ``line_no``, ``line`` and ``unreadable``.

    Files whose ``feed`` is in ``archives`` are unzipped as a stream, so a member is never fully decompressed in memory.
    Corruption may therefore surface after some lines have been emitted; callers discard the lines of unreadable files.
    Empty lines count toward ``line_no`` but produce no row.
    """
    metadata_fields = [
        f"{name} {dtype}" for name, dtype in files_df.dtypes if name != "content"
    ]
    schema = ", ".join(
        [*metadata_fields, "line_no bigint", "line binary", "unreadable boolean"]
    )

    def split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for file_index, opener in enumerate(_iter_openers(batch, archives)):
                for row in _iter_file_rows(opener):
                    rows.append((file_index, *row))
                    if len(rows) == _LINES_PER_BATCH:
                        yield _to_record_batch(batch, rows)
                        rows = []
            if rows:
                yield _to_record_batch(batch, rows)

    return files_df.mapInArrow(split_lines, schema)


def _iter_openers(
    files: pa.RecordBatch, archives: Mapping[str, ArchiveAccess]
) -> Iterator[_Opener]:
    """Yield an opener for each file, in order. Archives are decrypted in groups of about ``_MAX_GROUP_BYTES``."""
    openers, members, group_bytes = [], [], 0
    for file_number, (feed, content_scalar) in enumerate(
        zip(files["feed"].to_pylist(), files["content"]), start=1
    ):
        content = content_scalar.as_py()
        group_bytes += len(content or b"")
        if feed not in archives:
            openers.append(partial(io.BytesIO, content))
        else:
            try:
                members.append(member := _ArchiveMember(content, archives[feed]))
                openers.append(member.open)
            except _ARCHIVE_READ_ERRORS:
                openers.append(None)
        if group_bytes >= _MAX_GROUP_BYTES or file_number == len(files):
            _decrypt_members(members)
            yield from openers
            openers, members, group_bytes = [], [], 0


def _decrypt_members(members: list[_ArchiveMember]) -> None:
    """Decrypt members in vectorized groups by password. Small groups and oversized members fall back to zipfile."""
    by_password = defaultdict(list)
    for member in sorted(
        filter(_ArchiveMember.can_unlock, members),
        key=lambda member: len(member.sealed),
    ):
        by_password[member.password].append(member)
    for password, group in by_password.items():
        total_bytes = sum(len(member.sealed) for member in group)
        while group and total_bytes < _MIN_VECTORIZED_STREAMS * len(group[-1].sealed):
            total_bytes -= len(group.pop().sealed)
        group.reverse()
        for member, plaintext in zip(
            group, decrypt_vectorized([member.sealed for member in group], password)
        ):
            member.unlocked(plaintext)


def _iter_file_rows(opener: _Opener) -> Iterator[tuple[int, bytes | None, bool]]:
    try:
        for line_no, raw_line in enumerate(opener() if opener else (), start=1):
            line = raw_line.removesuffix(b"\n").removesuffix(b"\r")
            if line := line.removeprefix(codecs.BOM_UTF8) if line_no == 1 else line:
                yield line_no, line, False
    except _ARCHIVE_READ_ERRORS:
        yield END_OF_FILE, None, True
    else:
        yield END_OF_FILE, None, opener is None


def _to_record_batch(files: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    file_index, line_no, line, unreadable = zip(*rows)
    return (
        files.drop_columns(["content"])
        .take(pa.array(file_index, pa.int64()))
        .append_column("line_no", pa.array(line_no, pa.int64()))
        .append_column("line", pa.array(line, pa.binary()))
        .append_column("unreadable", pa.array(unreadable, pa.bool_()))
    )
