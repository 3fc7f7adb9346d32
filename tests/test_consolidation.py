"""Test splitting a month's records across workbooks against a sorted reference, and check which rows are read."""

from datetime import date
from decimal import Decimal
from itertools import batched, groupby

import pytest

from rateio.jobs.consolidate import consolidate_ledger
from rateio.sinks.tables import StoredTable
from tests.helpers import rows
from tests.workbook_files import read_sheet

MAY = date(2025, 5, 1)
LEDGER_SCHEMA = (
    "benefit_month DATE, contract STRING, branch_id BIGINT, report_id BIGINT, row_no BIGINT,"
    " name STRING, tax_id STRING, post STRING, amount DECIMAL(24, 6)"
)


def make_report_rows(
    contract: str | None, branch_id: int | None, report_id: int, row_numbers, month=MAY
) -> list[tuple]:
    # Synthetic data: the employee name encodes the branch ID and row number.
    return [
        (
            month,
            contract,
            branch_id,
            report_id,
            n,
            f"{branch_id}/{n}",
            "1",
            "Doca",
            Decimal(n),
        )
        for n in row_numbers
    ]


# Listed in workbook order. Includes a null branch, a duplicate row and a branch that exceeds two three-record sheets.
RECORDS = [
    *make_report_rows("", 2, 7, [1, 2, 3]),
    *make_report_rows("A", None, 9, [5, 6, 7, 8]),
    *make_report_rows("A", 1, 8, [3, 3]),
    *make_report_rows("A", 2, 7, range(4, 12)),
    *make_report_rows("A", 3, 6, [1]),
    *make_report_rows("A", 4, 5, [1]),
    *make_report_rows("A", 4, 4, [2, 3]),
    *make_report_rows("A", 4, 5, [4]),
]
NULL_KEY_RECORDS = [
    *make_report_rows(None, 1, 8, [9]),
    *make_report_rows("A", 1, 3, [9], month=None),
]


@pytest.mark.parametrize("sheet_records", [3, 100])
def test_parts_and_sources_match_sorted_records(spark, tmp_path, sheet_records):
    ledger_df = spark.createDataFrame(RECORDS[::-1] + NULL_KEY_RECORDS, LEDGER_SCHEMA)
    manifest_df = consolidate_ledger(ledger_df, str(tmp_path), sheet_records)
    expected_parts = {
        (contract, part_no): part
        for contract, records in groupby(RECORDS, lambda record: record[1])
        for part_no, part in enumerate(batched(records, sheet_records), 1)
    }
    assert rows(manifest_df, "contract", "part_no") == list(expected_parts)
    for (*_, file_name), part in zip(
        rows(manifest_df, "contract", "part_no", "file_name"), expected_parts.values()
    ):
        _, *data_rows, total_row = read_sheet(
            (tmp_path / "workbooks/2025-05" / file_name).read_bytes()
        ).values()
        assert [row[0] for row in data_rows] == [record[5] for record in part]
        assert Decimal(total_row[2]) == sum(record[8] for record in part)

    amounts = {}
    for key, part in expected_parts.items():
        for record in part:
            amounts.setdefault((MAY, *key, *record[2:4]), []).append(record[8])
    sources = rows(StoredTable(spark, f"{tmp_path}/sources").read())
    assert sorted(sources, key=lambda source: str(source[:5])) == [
        (*key, len(amounts[key]), sum(amounts[key])) for key in sorted(amounts, key=str)
    ]


def test_assigns_row_numbers_only_to_branch_crossing_sheet_boundary(
    spark, tmp_path, written_frames
):
    consolidate_ledger(
        spark.createDataFrame(RECORDS, LEDGER_SCHEMA), str(tmp_path), sheet_records=10
    )
    (numbered_df,) = (df for df in written_frames if "_serial" in df.columns)
    assert rows(numbered_df, "contract", "branch_id") == [("A", 2)] * 8


def test_empty_ledger_produces_no_workbooks(spark, tmp_path):
    assert (
        rows(
            consolidate_ledger(spark.createDataFrame([], LEDGER_SCHEMA), str(tmp_path))
        )
        == []
    )
    assert rows(StoredTable(spark, f"{tmp_path}/sources").read()) == []
