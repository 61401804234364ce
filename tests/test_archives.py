"""Tests that decrypting archives in a batch matches decrypting them individually."""

import io
import zipfile
from types import SimpleNamespace

import pyarrow as pa
import pytest

from ledgerwatch.sources.archives import END_OF_FILE, ArchiveAccess, read_lines
from tests.deliveries import make_encrypted_zip

# The passwords and all contents, including the corrupted ones, are synthetic test data.
ACCESS = {"named": ArchiveAccess("first", "DATA"), "unnamed": ArchiveAccess("second")}


def read_lines_locally(files: list[tuple[str, bytes]]) -> list[list[tuple] | None]:
    """Read the files in-process as a single task and return each file's numbered lines, or None if unreadable."""
    feeds, contents = zip(*files)
    batch = pa.record_batch(
        {"number": range(len(files)), "feed": feeds, "content": contents}
    )
    stub_df = SimpleNamespace(
        dtypes=[], mapInArrow=lambda func, schema: pa.Table.from_batches(func([batch]))
    )
    lines_by_file = [[] for _ in files]
    for row in read_lines(stub_df, ACCESS).to_pylist():
        if row["unreadable"]:
            lines_by_file[row["number"]] = None
        elif row["line_no"] != END_OF_FILE:
            lines_by_file[row["number"]].append((row["line_no"], row["line"]))
    return lines_by_file


def archive(feed: str, content: bytes) -> tuple[str, bytes]:
    return feed, make_encrypted_zip(
        {"DATA": content, "OTHER": b"ignored"}, ACCESS[feed].password
    )


@pytest.fixture
def decrypted_alone(monkeypatch):
    passwords = []
    original_decrypter = zipfile._ZipDecrypter
    monkeypatch.setattr(
        zipfile,
        "_ZipDecrypter",
        lambda password: passwords.append(password) or original_decrypter(password),
    )
    return passwords


def test_only_size_outliers_are_decrypted_individually(decrypted_alone):
    line_counts = [*range(60), 5000, *range(60)]
    files = [
        archive(feed, f"{feed}\n".encode() * count)
        for feed in ACCESS
        for count in line_counts
    ]
    expected = [
        [(i + 1, feed.encode()) for i in range(count)]
        for feed in ACCESS
        for count in line_counts
    ]
    assert read_lines_locally(files) == expected
    assert decrypted_alone == [b"first", b"second"]


def test_batched_and_individual_reads_match_for_corrupt_and_unusual_archives():
    _, valid_zip = archive("named", b"one\r\n\ntwo")
    unencrypted_zip = io.BytesIO()
    with zipfile.ZipFile(unencrypted_zip, "w", zipfile.ZIP_DEFLATED) as writer:
        writer.writestr("DATA", b"open")
    contents = [
        valid_zip,
        unencrypted_zip.getvalue(),
        make_encrypted_zip({"DATA": b""}, "wrong"),
        make_encrypted_zip({}, "first"),
    ]
    contents += [valid_zip[:end] for end in range(len(valid_zip))]
    for bit in (0x01, 0x08, 0x80):
        contents += [
            valid_zip[:i] + bytes([valid_zip[i] ^ bit]) + valid_zip[i + 1 :]
            for i in range(len(valid_zip))
        ]
    files = [(feed, content) for feed in (*ACCESS, "plain") for content in contents]
    batched_results = read_lines_locally(files)
    assert batched_results[:4] == [
        [(1, b"one"), (3, b"two")],
        [(1, b"open")],
        None,
        None,
    ]
    assert batched_results == [read_lines_locally([file])[0] for file in files]
