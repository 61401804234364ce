"""Synthetic landing files and a pure-Python reference implementation of the Spark loader."""

from __future__ import annotations

import io
import re
import struct
import zipfile
import zlib
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from ledgerwatch.sources.layouts import DELIVERIES, POSTING_LAYOUT, DeliverySpec, Layout
from ledgerwatch.workbench import POLL_TIME
from tests.support import password_of


def _zip_encrypt(data: bytes, password: str) -> bytes:
    """Encrypt data with the legacy ZipCrypto cipher, which ``zipfile`` can read but not write."""
    keys = [0x12345678, 0x23456789, 0x34567890]

    def update_keys(byte: int) -> None:
        keys[0] = ~zlib.crc32(bytes([byte]), ~keys[0]) & 0xFFFFFFFF
        keys[1] = ((keys[1] + (keys[0] & 0xFF)) * 134775813 + 1) & 0xFFFFFFFF
        keys[2] = ~zlib.crc32(bytes([keys[1] >> 24]), ~keys[2]) & 0xFFFFFFFF

    for byte in password.encode():
        update_keys(byte)
    ciphertext = bytearray()
    for byte in data:
        ciphertext.append(byte ^ ((keys[2] | 2) * ((keys[2] | 2) ^ 1) >> 8) & 0xFF)
        update_keys(byte)
    return bytes(ciphertext)


def make_encrypted_zip(members: dict[str, bytes], password: str) -> bytes:
    body = central_dir = b""
    for name, data in members.items():
        checksum = zlib.crc32(data)
        ciphertext = _zip_encrypt(bytes(11) + bytes([checksum >> 24]) + data, password)
        header = struct.pack(
            "<5H3L2H",
            20,
            1,
            0,
            0,
            33,
            checksum,
            len(ciphertext),
            len(data),
            len(name),
            0,
        )
        central_dir += (
            b"PK\1\2\x14\0"
            + header
            + struct.pack("<3H2L", 0, 0, 0, 0, len(body))
            + name.encode()
        )
        body += b"PK\3\4" + header + name.encode() + ciphertext
    return (
        body
        + central_dir
        + b"PK\5\6"
        + struct.pack(
            "<4H2LH", 0, 0, len(members), len(members), len(central_dir), len(body), 0
        )
    )


def make_posting_line(**overrides: str) -> bytes:
    defaults = {
        "cpu_date": "20260228",
        "txn_time": "905",
        "act_no": "000000000042",
        "txn_amt": "12.5",
        "txn_name": "跨行轉入",
    }
    return b"".join(
        {**defaults, **overrides}.get(field.name, "").encode().ljust(field.width)
        for field in POSTING_LAYOUT.fields
    )


def make_landing_file(
    site: str,
    feed: str,
    name: str,
    content: bytes | dict[str, bytes],
    age_seconds: int | None = 3600,
) -> dict:
    return {
        "path": f"{site}/{feed}/{name}",
        "site": site,
        "feed": feed,
        "file_name": name,
        "modified_at": (
            None if age_seconds is None else POLL_TIME - timedelta(seconds=age_seconds)
        ),
        "content": (
            make_encrypted_zip(content, password_of(feed))
            if isinstance(content, dict)
            else content
        ),
    }


def make_account_pieces(site: str, labels: str = "ABCDEFGH") -> list[dict]:
    """Build one account master archive per label, with modification times 15 minutes apart."""
    line = "00000000000{}〨A000000001〨0〨 〨0〨0000011〨-5.25〨20200229〨〨Y"
    return [
        make_landing_file(
            site,
            "account_master",
            f"AM_{label}_202603.zip",
            {"DATA": line.format(label).encode()},
            9000 - 900 * index,
        )
        for index, label in enumerate(labels)
    ]


def make_edge_case_files() -> list[dict]:
    """Build synthetic files covering the late, duplicate, misnamed and corrupt cases the loader must handle."""
    valid_line = make_posting_line()
    lines = [
        b"\xef\xbb\xbf" + valid_line,
        b"",
        valid_line,
        valid_line[:-1],
        b" " * 113,
        make_posting_line(act_no="", txn_amt="-0.01", ps_bal="007"),
        make_posting_line(cpu_date="20260230", txn_amt="x"),
        make_posting_line(cpu_date="2026021"),
        *(
            make_posting_line(txn_amt=amount)
            for amount in ("1.234", "1.", "+1", "1,000", "1e3")
        ),
        valid_line[:93] + "轉".encode() + valid_line[96:],
    ]
    valid_zip = make_encrypted_zip(
        {"POSTINGS": (valid_line + b"\n") * 700}, password_of("ledger")
    )
    bit_flipped_zip = valid_zip[:-200] + bytes([valid_zip[-200] ^ 1]) + valid_zip[-199:]
    corrupt_part = {**make_account_pieces("S5")[0], "content": b"PK"}
    customer_data = (
        'A000000001〨〨1〨19xx〨73〨tw〨0〨N〨a,"b"|c\nshort〨line\n'.encode()
    )
    return [
        make_landing_file(
            "S1",
            "ledger",
            "L_20260301.zip",
            {"NOTE": b"skip me", "POSTINGS": b"\r\n".join(lines)},
            8000,
        ),
        make_landing_file(
            "S1", "ledger", "L_20260301_again.zip", {"POSTINGS": valid_line}, 100
        ),
        make_landing_file(
            "S1", "ledger", "L_20260302.zip", {"POSTINGS": valid_line}, 60
        ),
        make_landing_file(
            "S1", "ledger", "L_20260303.zip", {"POSTINGS": valid_line}, 59
        ),
        make_landing_file(
            "S1", "ledger", "L_20260226.zip", {"POSTINGS": valid_line}, None
        ),
        *(
            make_landing_file("S1", "ledger", name, {"POSTINGS": valid_line})
            for name in ("L_20260225.ZIP", "L_20260231.zip", "L.zip")
        ),
        make_landing_file(
            "S1",
            "early_ledger",
            "E_20260301.zip",
            {"DATA": valid_line + b"\n", "NOTE": b"skip me"},
        ),
        make_landing_file("S1", "unknown", "U_20260301.zip", b""),
        make_landing_file("S2", "ledger", "L_20260227.zip", bit_flipped_zip),
        make_landing_file("S2", "ledger", "L_20260228.zip", valid_zip[:500]),
        make_landing_file(
            "S2",
            "ledger",
            "L_20260301.zip",
            make_encrypted_zip({"POSTINGS": valid_line}, "wrong"),
        ),
        make_landing_file("S2", "ledger", "L_20260302.zip", {"OTHER": valid_line}),
        make_landing_file("S2", "early_ledger", "E_20260301.zip", {}),
        make_landing_file("S2", "early_ledger", "E_20260302.zip", {"DATA": b""}),
        make_landing_file(
            "007",
            "warning_flags",
            "W_20260301.csv",
            b'\xef\xbb\xbf 1 |B|N|"|20260101||Y\n\n1|B\n\xff|||||\n1||||2026||Y',
        ),
        make_landing_file(
            "", "warning_flags", "W_20260301.csv", b"2||||||\n\xff||||||\n"
        ),
        make_landing_file("007", "warning_flags", "W_20260302.csv", b""),
        *make_account_pieces("S3"),
        *make_account_pieces("S4", "ACDEFGZ"),
        corrupt_part,
        *make_account_pieces("S5")[1:],
        *(
            make_landing_file(
                "S3",
                "customer_master",
                f"CM_{part}_202603.zip",
                {"D": customer_data},
                500 * part,
            )
            for part in range(1, 17)
        ),
    ]


def _parse_record(line: bytes, layout: Layout) -> tuple | str:
    """Parse a line into a tuple of field values, or return the reject reason if it is invalid."""
    if layout.separator:
        cells = line.split(layout.separator.encode())
    else:
        stream = io.BytesIO(line)
        cells = (
            [stream.read(field.width) for field in layout.fields]
            if len(line) == 113
            else []
        )
    try:
        values = dict(
            zip(
                layout.fields,
                [cell.decode().strip(" ") or None for cell in cells],
                strict=True,
            )
        )
    except ValueError:
        return "layout"
    for field, text in sorted(values.items(), key=lambda item: item[0].kind):
        if text and field.kind == "date":
            if not (parsed := _try_parse_date(text)):
                return "date"
            values[field] = parsed
        elif text and field.kind == "money":
            if not re.fullmatch(r"-?[0-9]{1,16}(\.[0-9]{1,2})?", text):
                return "amount"
            values[field] = Decimal(text)
    return tuple(values.values())


def _try_parse_date(text: str):
    try:
        return (
            datetime.strptime(text, "%Y%m%d").date()
            if re.fullmatch("[0-9]{8}", text)
            else None
        )
    except ValueError:
        return None


def _read_file_data(file: dict, delivery: DeliverySpec) -> bytes | None:
    if not delivery.zipped:
        return file["content"]
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["content"]))
        return archive.read(
            delivery.member or archive.namelist()[0],
            password_of(delivery.feed).encode(),
        )
    except (zipfile.BadZipFile, zlib.error, LookupError, RuntimeError):
        return None


def _find_ready_batches(files: list[dict]) -> dict[tuple, list[dict]]:
    batches = defaultdict(dict)
    stable_files = [
        file
        for file in files
        if file["modified_at"]
        and (POLL_TIME - file["modified_at"]).total_seconds() >= 60
    ]
    for file in sorted(
        stable_files, key=lambda file: (file["modified_at"], file["path"])
    ):
        for delivery in DELIVERIES:
            name = file["file_name"]
            date_match = re.search("[0-9]{6}" if delivery.monthly else "[0-9]{8}", name)
            if (
                delivery.feed == file["feed"]
                and name.endswith(delivery.extension)
                and date_match
            ):
                part = name.split("_")[-2] if delivery.pieces else ""
                if (
                    batch_date := _try_parse_date((date_match[0] + "01")[:8])
                ) and part in (delivery.pieces or [""]):
                    batches[file["site"], delivery, batch_date].setdefault(part, file)
    return {
        key: list(parts.values())
        for key, parts in batches.items()
        if len(parts) >= len(key[1].pieces)
    }


def compute_expected_load(
    files: list[dict],
) -> tuple[dict[str, list[tuple]], list[tuple], list[tuple]]:
    """Return the expected rows per feed, the rejected records, and the outcome of each ready batch."""
    rows_by_feed = defaultdict(list)
    rejects = []
    outcomes = []
    for (site, delivery, batch_date), batch_files in _find_ready_batches(files).items():
        batch_key, valid_rows, batch_rejects = (site, delivery.feed, batch_date), [], []
        for file in batch_files:
            if (data := _read_file_data(file, delivery)) is None:
                batch_rejects.append((file["path"], 0, *batch_key, "archive"))
                continue
            for line_no, line in enumerate(
                re.split(b"\r?\n", data.removeprefix(b"\xef\xbb\xbf")), start=1
            ):
                if line and isinstance(
                    record := _parse_record(line, delivery.layout), str
                ):
                    batch_rejects.append((file["path"], line_no, *batch_key, record))
                elif line:
                    valid_rows.append(
                        (file["path"], line_no, site, batch_date, *record)
                    )
        rejects += batch_rejects
        if any(reject[-1] == "archive" for reject in batch_rejects):
            outcomes.append((*batch_key, "failed", 0, 0))
        else:
            outcomes.append((*batch_key, "loaded", len(valid_rows), len(batch_rejects)))
            rows_by_feed[delivery.feed] += valid_rows
    return rows_by_feed, rejects, outcomes
