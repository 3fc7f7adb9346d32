"""Tests for .xls decoding, using workbooks built record by record from the format spec. Corruption is synthetic."""

import random
import struct
from contextlib import suppress
from datetime import datetime

import pytest

from rateio.errors import SheetNotFoundError
from rateio.sources.tables import SCHEMAS
from rateio.sources.workbooks import read_legacy_sheet_rows, sheet_rows
from tests.helpers import rows
from tests.workbook_files import build_workbook

END_OF_CHAIN = 0xFFFFFFFE


def encode_record(record_type: int, payload: bytes = b"") -> bytes:
    return struct.pack("<HH", record_type, len(payload)) + payload


def encode_cell(record_type: int, row: int, column: int, value: bytes) -> bytes:
    return encode_record(record_type, struct.pack("<HHH", row, column, 0) + value)


def encode_label(row: int, column: int, text: str) -> bytes:
    return encode_cell(
        0x204, row, column, struct.pack("<HB", len(text), 0) + text.encode("latin-1")
    )


def section(records: bytes) -> bytes:
    return (
        encode_record(0x809, struct.pack("<H14x", 0x600))
        + records
        + encode_record(0x0A)
    )


def build_legacy_workbook(global_records: bytes = b"", **sheets: bytes) -> bytes:
    """Build a compound file with a workbook stream small enough for 64-byte mini sectors, chained in reverse."""

    def encode_globals(sheet_offset: int) -> bytes:
        sheet_records = b""
        for sheet_name, cells in sheets.items():
            sheet_records += encode_record(
                0x85,
                struct.pack("<IHBB", sheet_offset, 0, len(sheet_name), 0)
                + sheet_name.encode(),
            )
            sheet_offset += len(section(cells))
        return section(sheet_records + global_records)

    def encode_sector(*sector_ids: int) -> bytes:
        return struct.pack(f"<{len(sector_ids)}I", *sector_ids).ljust(512, b"\xff")

    def encode_dir_entry(name: str, start_sector: int, size: int) -> bytes:
        return struct.pack(
            "<64sH50xII4x",
            name.encode("utf-16-le"),
            2 * len(name) + 2,
            start_sector,
            size,
        )

    stream = encode_globals(len(encode_globals(0))) + b"".join(
        map(section, sheets.values())
    )
    header = bytes.fromhex("d0cf11e0a1b11ae1") + struct.pack(
        "<22xHH10x9I", 9, 6, 1, 1, 0, 4096, 2, 1, END_OF_CHAIN, 0, 0
    )
    return b"".join(
        [
            header.ljust(512, b"\xff"),
            encode_sector(0xFFFFFFFD, END_OF_CHAIN, END_OF_CHAIN, 4, END_OF_CHAIN),
            (
                encode_dir_entry("Root Entry", 3, 1024)
                + encode_dir_entry("Workbook", 15, len(stream))
            ).ljust(512, b"\0"),
            encode_sector(END_OF_CHAIN, *range(15)),
            *(
                stream[offset : offset + 64].ljust(64, b"\0")
                for offset in range(960, -1, -64)
            ),
        ]
    )


def test_decodes_all_cell_types():
    cells = [
        encode_cell(0x203, 3, 1, struct.pack("<d", 12345678901.0)),
        encode_cell(0x27E, 3, 2, struct.pack("<i", 52510 << 2 | 3)),
        encode_cell(0xBD, 4, 0, struct.pack("<iHIH", -7 << 2 | 2, 0, 0x3FF80000, 1)),
        encode_cell(0x205, 5, 0, b"\x01\x00"),
        encode_cell(0x205, 5, 1, b"\x07\x01"),
        encode_cell(0x06, 5, 2, struct.pack("<d8x", 0.1)),
        encode_cell(0x06, 5, 3, b"\x00\x00\x00\x00\x00\x00\xff\xff" + bytes(8))
        + encode_record(0x207, b"\x02\x00\x00ok"),
        encode_cell(0x06, 5, 4, b"\x01\x00\x00\x00\x00\x00\xff\xff" + bytes(8)),
        encode_cell(0x06, 5, 5, b"\x02\x00\x07\x00\x00\x00\xff\xff" + bytes(8)),
        section(encode_label(0, 0, "in a chart")),
        encode_label(1, 0, "Pátio") + encode_label(1, 1, "N/A"),
    ]
    assert list(sheet_rows(build_legacy_workbook(a=b"".join(cells)))) == [
        (1, ["Pátio"]),
        (3, [None, "12345678901", "525.1"]),
        (4, ["-7", "1.5"]),
        (5, ["True", None, "0.1", "ok", "False"]),
    ]


def test_shared_strings_span_continue_records():
    rich_text = struct.pack("<HBH", 2, 8, 1) + b"um"
    shared_strings = (
        encode_record(0xFC, struct.pack("<II", 3, 3) + rich_text + bytes(2))
        + encode_record(
            0x3C, bytes(2) + struct.pack("<HB", 4, 0) + "çã".encode("latin-1")
        )
        + encode_record(0x3C, b"\x01" + "–x".encode("utf-16-le"))
        + encode_record(0x3C, struct.pack("<HB", 2, 1) + "👍".encode("utf-16-le"))
    )
    cells = b"".join(encode_cell(0xFD, 0, i, struct.pack("<I", i)) for i in range(3))
    assert list(sheet_rows(build_legacy_workbook(shared_strings, a=cells))) == [
        (0, ["um", "çã–x", "👍"])
    ]


def test_sheet_lookup_requires_exact_name():
    content = build_legacy_workbook(
        Outra=encode_label(0, 0, "a"), POSTOS=encode_label(0, 0, "b")
    )
    assert list(sheet_rows(content, "POSTOS")) == [(0, ["b"])]
    with pytest.raises(SheetNotFoundError):
        list(sheet_rows(content, "Postos"))


def test_rejects_password_protected_workbook():
    with pytest.raises(ValueError, match="password"):
        list(sheet_rows(build_legacy_workbook(encode_record(0x2F), a=b"")))


def test_decoder_does_not_hang_on_corrupt_input():
    valid = build_legacy_workbook(
        encode_record(0xFC, bytes(8) + b"\x02\x00\x00um"), a=encode_label(0, 0, "a")
    )
    rng = random.Random(0)
    for _ in range(5000):
        corrupted = bytearray(valid)
        for offset in rng.sample(range(8, len(valid)), 20):
            corrupted[offset] = rng.choice([0, 1, 2, 255, rng.randrange(256)])
        with suppress(
            ValueError, IndexError, TypeError, struct.error, SheetNotFoundError
        ):
            list(sheet_rows(bytes(corrupted)))


def test_reads_only_legacy_files(spark):
    def build_files_df(*contents: bytes):
        files = [
            (file_id, "x.xls", datetime(2025, 1, 1), content)
            for file_id, content in enumerate(contents)
        ]
        return spark.createDataFrame(files, SCHEMAS["report_files"])

    legacy = build_legacy_workbook(
        Outra=encode_label(0, 0, "a"), POSTOS=encode_label(2, 0, "b")
    )
    result_df = read_legacy_sheet_rows(
        build_files_df(legacy, legacy[:600], build_workbook(a=[["c"]])),
        build_files_df(legacy),
    )
    assert rows(result_df) == [
        ("mapping", 0, 2, ["b"], None),
        ("report", 0, 0, ["a"], None),
        ("report", 1, None, None, "unreadable"),
    ]
