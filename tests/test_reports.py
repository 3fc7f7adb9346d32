"""Tests for sheet parsing and contract mapping against manually calculated results."""

from datetime import datetime
from decimal import Decimal

import pytest

from rateio.errors import MappingError
from rateio.jobs.inputs import Inputs
from rateio.operators.outline import BLOCK_ROWS
from rateio.operators.reports import Reports
from rateio.queries import parsing, summaries
from rateio.sinks.tables import StoredTable
from rateio.sources.tables import SCHEMAS
from tests import example
from tests.helpers import HEADER, MAPPING_HEADER, build_sheet_rows, rows, write_tables

DATA_ROW = ["X", "1", "P", "L", "1"]

# Case name -> (cells by row number, expected record row numbers or None if the layout is rejected).
LAYOUTS = {
    "header on the 15th row": ({14: HEADER, 15: DATA_ROW}, [15]),
    "header on the 16th row": ({15: HEADER, 16: DATA_ROW}, None),
    "no amount column": ({0: HEADER[:3], 1: DATA_ROW}, None),
    "only the first header counts": ({0: HEADER[:2], 1: HEADER, 2: DATA_ROW}, None),
    "header only": ({0: HEADER}, []),
    "repeated header": ({0: HEADER, 1: DATA_ROW, 2: HEADER, 3: DATA_ROW}, [1, 2, 3]),
    "subtotal in the batch column": (
        {0: HEADER, 1: ["X", "1", "P", "a SUBTOTAL b", "1"], 2: DATA_ROW},
        [2],
    ),
    "subtotal in the name column": (
        {0: HEADER, 1: DATA_ROW, 2: ["Subtotal:", None, None, None, "1"]},
        [1, 2],
    ),
    "no batch column": (
        {
            0: [*HEADER[:3], "OUTRO", "VALOR"],
            1: [None, None, None, "Total Geral", "9"],
            2: DATA_ROW,
        },
        [2],
    ),
    "indented footer": ({0: HEADER, 1: [" Período: x"], 2: DATA_ROW}, [1, 2]),
    "a name that looks like a footer": (
        {0: HEADER, 1: DATA_ROW, 2: ["Periodontia X", *DATA_ROW[1:]], 3: DATA_ROW},
        [1],
    ),
    "footer label outside column A": (
        {0: ["CPF", "NOME", *HEADER[2:]], 1: [None, "Período: x"], 2: DATA_ROW},
        [1, 2],
    ),
    "company without a colon": (
        {0: HEADER, 1: ["Empresa X"], 2: ["Empresa: X"], 3: DATA_ROW},
        [1],
    ),
    "a name of white space": ({0: HEADER, 1: [" "], 2: [None, "", "P", "L", "5"]}, [1]),
    "footer labels above the header": (
        {0: ["Empresa: X"], 1: HEADER, 2: DATA_ROW, 3: ["Empresa: X"], 4: DATA_ROW},
        [2],
    ),
    "footer blocks away": (
        {
            0: HEADER,
            BLOCK_ROWS: DATA_ROW,
            5 * BLOCK_ROWS: ["Data/Hora"],
            10**15: DATA_ROW,
        },
        [BLOCK_ROWS],
    ),
}


@pytest.fixture(scope="module")
def kept_rows(spark) -> dict[str, list[int] | None]:
    sheet_rows = [
        (report_id, *row)
        for report_id, (sheet, _) in enumerate(LAYOUTS.values())
        for row in sheet.items()
    ]
    reports = Reports.from_rows(
        spark.createDataFrame(sheet_rows, SCHEMAS["report_rows"])
    )
    is_accepted = dict(rows(reports.layouts(), "report_id", "is_accepted"))
    records = rows(reports.records())
    return {
        name: (
            [record[1] for record in records if record[0] == report_id]
            if is_accepted[report_id]
            else None
        )
        for report_id, name in enumerate(LAYOUTS)
    }


@pytest.fixture(scope="module")
def example_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("example"),
        report_rows=build_sheet_rows(1, example.REPORT)
        + build_sheet_rows(2, [HEADER[:3]])
        + build_sheet_rows(3, [["?"]]),
        mapping_rows=build_sheet_rows(1, example.MAPPING),
        mapping_versions=[(1, "repository", "postos.xlsx", datetime(2025, 1, 1))],
    )


@pytest.mark.parametrize("name", LAYOUTS)
def test_layout_yields_expected_rows(kept_rows, name):
    assert kept_rows[name] == LAYOUTS[name][1]


def test_assigns_contracts_to_records(spark, example_tables):
    assigned_df = summaries.assign_contracts(spark, example_tables)
    assert (
        rows(assigned_df, "row_no", "name", "tax_id", "post", "amount", "contract")
        == example.RECORDS
    )


def test_computes_report_metrics(spark, example_tables):
    assert rows(summaries.report_metrics(spark, example_tables)) == [
        (1, 6, Decimal("2099.85"), 2, 2, 2, 3, "01/07/2025 a 31/07/2025")
    ]


def test_rejected_reports_are_listed_with_a_reason(spark, example_tables, tmp_path):
    parsing.parse_reports(spark, example_tables, str(tmp_path))
    assert rows(StoredTable(spark, f"{tmp_path}/rejected_reports").read()) == [
        (2, "the header has no column for: amount"),
        (3, "no header within the first 15 rows"),
    ]


@pytest.mark.parametrize(
    ("versions", "message"),
    [
        ([(1, "upload")], "no default mapping"),
        ([(1, "repository"), (2, "repository")], "version 2, is unusable"),
        ([(1, "repository"), (3, "repository")], "version 3, is unusable"),
    ],
)
def test_missing_or_invalid_default_mapping_raises_without_fallback(
    spark, tmp_path, versions, message
):
    data_dir = write_tables(
        tmp_path,
        mapping_rows=build_sheet_rows(1, [MAPPING_HEADER])
        + build_sheet_rows(2, [MAPPING_HEADER[:1]]),
        mapping_versions=[
            (mapping_id, origin, "postos.xlsx", datetime(2025, 1, 1))
            for mapping_id, origin in versions
        ],
    )
    with pytest.raises(MappingError, match=message):
        Inputs(spark, data_dir).assigned_records()
