"""Tests for report workbook metrics and cell type audits. The personal data and the corrupt file are synthetic."""

import io
import zipfile
from datetime import datetime
from decimal import Decimal

import pytest

from rateio.queries import files
from rateio.sinks.tables import StoredTable
from rateio.sources.cell_types import is_date_format
from rateio.sources.workbooks import sheet_rows
from tests import example
from tests.helpers import HEADER, rows, write_tables
from tests.workbook_files import (
    DOCUMENT_RELS_NS,
    SPREADSHEET_NS,
    build_xlsx_package,
    build_workbook,
)

RECEIVED_AT = datetime(2025, 6, 20)

# Styles 1 and 2 are date formats; style 3 is a currency format.
STYLES = (
    f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]#,##0.00 &quot;reais&quot;"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
    '<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)


def build_styled_workbook(*cell_rows: list[str], from_1904: bool = False) -> bytes:
    """Build a workbook with `STYLES` from cells given as raw XML or plain text."""

    def to_cell_xml(text: str) -> str:
        return (
            text
            if text.startswith("<")
            else f'<c t="inlineStr"><is><t>{text}</t></is></c>'
        )

    rows_xml = "".join(
        f"<row>{''.join(map(to_cell_xml, row))}</row>" for row in cell_rows
    )
    base_workbook = zipfile.ZipFile(io.BytesIO(build_xlsx_package({"a": rows_xml})))
    styles_rel = f'<Relationship Id="t" Type="{DOCUMENT_RELS_NS}/styles" Target="styles.xml"/></Relationships>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as workbook:
        workbook.writestr("xl/styles.xml", STYLES)
        for name in base_workbook.namelist():
            text = (
                base_workbook.read(name)
                .decode()
                .replace("<sheets>", f'<workbookPr date1904="{from_1904:d}"/><sheets>')
            )
            workbook.writestr(
                name,
                (
                    text.replace("</Relationships>", styles_rel)
                    if name.startswith("xl/")
                    else text
                ),
            )
    return buffer.getvalue()


def number(value: float, style: int = 0) -> str:
    return f'<c s="{style}"><v>{value}</v></c>'


def test_parses_1900_and_1904_dates_and_preserves_other_numbers():
    cells = [
        number(45809, 1),
        number(45809.75, 2),
        '<c t="d"><v>2025-06-01T08:30:00Z</v></c>',
        number(45809, 3),
    ]
    assert list(sheet_rows(build_styled_workbook([*cells, number(1e12, 1)]))) == [
        (
            0,
            [
                "2025-06-01 00:00:00",
                "2025-06-01 18:00:00",
                "2025-06-01 08:30:00",
                "45809",
                "day 1000000000000.0",
            ],
        )
    ]
    assert list(
        sheet_rows(build_styled_workbook([number(45809 - 1462, 1)], from_1904=True))
    ) == [(0, ["2025-06-01 00:00:00"])]


@pytest.mark.parametrize(
    ("code", "is_date"),
    [
        ("[$-416]mmm\\-yy;@", True),
        ("[h]", True),
        ("General", False),
        ("0.00E+00", False),
        ("[$R$-416] 0\\d_m", False),
    ],
)
def test_date_format_requires_unescaped_date_tokens(code, is_date):
    assert is_date_format(164, code) == is_date


def test_audit_flags_anomalous_cells_and_treats_date_amounts_as_zero(spark, tmp_path):
    error_cell, boolean_cell = (
        '<c t="e"><f>1/0</f><v>#DIV/0!</v></c>',
        '<c t="b"><v>1</v></c>',
    )
    report = build_styled_workbook(
        [number(45809, 1)],
        HEADER,
        ["A", "1", "Doca", error_cell, number(45809, 1)],
        ["B", boolean_cell, "N/A", "L", number(12.5, 3)],
        ["NULL", error_cell, "Doca", "L", number(7)],
        ["Empresa: X", error_cell],
    )
    file_rows = [
        (1, "a.xlsx", RECEIVED_AT, report),
        (2, "b.xlsx", RECEIVED_AT, build_styled_workbook([error_cell, "x"])),
        (3, "c", RECEIVED_AT, b"?"),
    ]
    audit_df = files.audit_cell_types(
        spark, write_tables(tmp_path / "in", report_files=file_rows), f"{tmp_path}/out"
    )
    assert rows(audit_df) == [
        (1, 2, "amount", "date", "2025-06-01 00:00:00", True, 0),
        (1, 3, "post", "placeholder", "N/A", True, Decimal("12.5")),
        (1, 3, "tax_id", "boolean", "True", True, Decimal("12.5")),
        (1, 4, "name", "placeholder", "NULL", False, 0),
        (1, 4, "tax_id", "error", "#DIV/0!", False, 0),
    ]
    failed_df = StoredTable(spark, f"{tmp_path}/out/failed_files").read()
    assert rows(failed_df, "file_id", "status") == [
        (2, "bad_layout"),
        (3, "unreadable"),
    ]


def test_review_reports_metrics_per_file_and_preserves_file_names(spark, tmp_path):
    file_name = f"_Relatório: {'é' * 300}.xlsx"
    contents = [build_workbook(a=example.REPORT)] * 2 + [
        build_workbook(a=[HEADER, ["Período: junho"]]),
        b"",
    ]
    data_dir = write_tables(
        tmp_path / "in",
        report_files=[
            (file_id, file_name, RECEIVED_AT, content)
            for file_id, content in enumerate(contents)
        ],
        mapping_files=[
            (8, "old", datetime(2020, 1, 1), b""),
            (7, "new", RECEIVED_AT, build_workbook(POSTOS=example.MAPPING)),
        ],
    )
    expected_metrics = (
        "ok",
        6,
        Decimal("2099.85"),
        2,
        2,
        2,
        7,
        3,
        "01/07/2025 a 31/07/2025",
        "77:B",
    )
    assert rows(files.review_report_files(spark, data_dir, f"{tmp_path}/out")) == [
        (0, file_name, *expected_metrics),
        (1, file_name, *expected_metrics),
        (2, file_name, "no_records", 0, 0, 0, 0, 0, 7, 3, "junho", None),
        (3, file_name, "unreadable", 0, 0, 0, 0, 0, 7, 3, None, None),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out/records").drop("commit")) == [
        (file_id, *record) for file_id in (0, 1) for record in example.RECORDS
    ]
    assert [
        spark.read.parquet(f"{tmp_path}/out/{table}").count()
        for table in ("summary", "unmapped_posts")
    ] == [6, 4]
