"""Workbook round-trip tests using both the general-purpose reader and the low-overhead fast path."""

import io
import zipfile
from decimal import Decimal
from xml.etree import ElementTree

import pytest

from rateio.sinks import workbooks, xlsx
from rateio.sources.xlsx import read_cells
from tests.helpers import rows
from tests.workbook_files import build_workbook

# Synthetic strings that resemble markup or escape sequences, or contain characters that are invalid in XML.
TEXTS = [
    "",
    " a ",
    "=1",
    "</row><c <v>",
    "&lt;&amp;",
    '"x"',
    "a\r\nb\t",
    "_x000D_",
    "_x005F_",
    "\x00\x1f\uffff",
    "ﬁé👍",
]
LINES_SCHEMA = "book INT, line_no BIGINT, is_record BOOLEAN, texts ARRAY<STRING>, amount DECIMAL(34, 6), sheet_title STRING"


def materialize_sheet(title: str, sheet_rows) -> tuple[str, list]:
    return title, list(sheet_rows)


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_workbooks_round_trip_without_xml_parser(
    spark, with_settings, monkeypatch, tmp_path, batch_rows
):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    sizes = [1, 2, 7, 14, 30, 1500]
    input_rows = [
        (
            size,
            n,
            n > 0,
            [TEXTS[n % len(TEXTS)], f"0{n}", "P"],
            Decimal(n) if n else None,
            None if n else f"<&{size}>",
        )
        for size in sizes
        for n in range(size)
    ]
    rendered = rows(
        workbooks.render_workbooks(
            spark.createDataFrame(input_rows, LINES_SCHEMA), ["book"]
        )
    )
    assert [size for size, _ in rendered] == sizes
    for size, content in rendered:
        expected_rows = [
            (n, [TEXTS[n % len(TEXTS)] or None, f"0{n}", "P", *[f"{n}.000000"][:n]])
            for n in range(size)
        ]
        assert zipfile.ZipFile(io.BytesIO(content)).testzip() is None
        assert materialize_sheet(*read_cells(content, None, str)) == (
            f"<&{size}>",
            expected_rows,
        )
        (tmp_path / "book.xlsx").write_bytes(content)
        with monkeypatch.context() as patch:
            patch.delattr(ElementTree, "XMLParser")
            assert materialize_sheet(
                *workbooks._read_workbook_file(f"file:{tmp_path}/book.xlsx")
            ) == (f"<&{size}>", expected_rows)


def test_reads_externally_generated_workbook():
    assert materialize_sheet(*xlsx.read_sheet(build_workbook(Folha=[["a", "b"]]))) == (
        "Folha",
        [(0, ["a", "b"])],
    )
