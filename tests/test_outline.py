"""Tests that report outlines scan the sheet rows once and account for every row."""

from rateio.operators.outline import (
    BLOCK_ROWS,
    find_boundary_candidates,
    build_report_outlines,
)
from rateio.sources.tables import SCHEMAS, read_table
from tests.helpers import HEADER, final_plan, build_sheet_rows, rows

# Synthetic test data.
DATA_ROW = ["X", "1", "Doca", "L", "1"]
GRAND_TOTAL = [None, None, None, "Total Geral", "1"]


def test_scans_sheet_rows_once(spark, branch_tables):
    outline_df = build_report_outlines(
        find_boundary_candidates(read_table(spark, branch_tables, "report_rows"))
    )
    assert final_plan(outline_df).count("FileScan") == 1


def test_data_rows_in_block_collapse_to_one_boundary_candidate(spark):
    sheet_rows_df = spark.createDataFrame(
        build_sheet_rows(1, [HEADER, *[DATA_ROW] * 50, GRAND_TOTAL]),
        SCHEMAS["report_rows"],
    )
    assert rows(find_boundary_candidates(sheet_rows_df), "first_row", "n_rows") == [
        (0, 1),
        (1, 50),
        (51, 1),
    ]


def test_block_counts_include_null_empty_and_duplicate_rows(spark):
    data = [
        *build_sheet_rows(
            1, [["Empresa: X"], HEADER, DATA_ROW, None, [], [None], GRAND_TOTAL]
        )
        * 2,
        (1, BLOCK_ROWS, DATA_ROW),
        (1, None, ["Empresa: X"]),
        (2, 0, None),
        (None, 0, HEADER),
    ]
    sheet_rows_df = spark.createDataFrame(data, SCHEMAS["report_rows"])
    outline_df = build_report_outlines(find_boundary_candidates(sheet_rows_df))
    assert rows(
        outline_df, "report_id", "block", "n_rows", "header_row", "cutoff_row"
    ) == [
        (None, 0, 1, 0, None),
        (1, None, 1, 1, 6),
        (1, 0, 14, 1, 6),
        (1, 1, 1, 1, 6),
        (2, 0, 1, None, None),
    ]
    assert (
        rows(build_report_outlines(find_boundary_candidates(sheet_rows_df.limit(0))))
        == []
    )
