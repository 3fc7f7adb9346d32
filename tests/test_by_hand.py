"""Test the queries on the `branches` tables against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest
from pytest import approx

from rateio.queries import validation
from rateio.queries.catalog import all_queries
from tests.branches import (
    ANA,
    APR,
    BIA,
    CID,
    DAN,
    FEB,
    FIRST_SAVED,
    LAST_SAVED,
    MAR,
    MAY,
    MISTYPED,
    SOMEBODY,
)
from tests.helpers import rows

NO_CONTRACT = "SEM_CONTRATO"
FEB_END = date(2025, 2, 28)

EXPECTED = {
    "mapping_status": [
        (1, "ok", 3, 3, 3, False),
        (2, "ok", 8, 4, 3, True),
        (3, "ok", 1, 1, 1, False),
        (4, "missing_columns", 1, 0, 0, False),
        (5, "empty", 0, 0, 0, False),
    ],
    "audit_mapping_entries": [
        (2, 5, "DOCA", "A", "repeat", 1, "A"),
        (2, 6, "COPA", "X", "conflict", 2, "B"),
        (2, 7, "PATIO", None, "no_contract", None, None),
        (2, 8, "", "Z", "no_post", None, None),
    ],
    "mapping_history": [
        ("COPA", 1, "B", FIRST_SAVED, None, None),
        ("DOCA", 1, "OLD", FIRST_SAVED, LAST_SAVED, "moved"),
        ("DOCA", 2, "A", LAST_SAVED, None, None),
        ("PONTE", 2, "D", LAST_SAVED, None, None),
        ("SALA", 1, "C", FIRST_SAVED, LAST_SAVED, "dropped"),
        ("TORRE", 2, "B", LAST_SAVED, None, None),
    ],
    "replay_uploads": [
        (1, 1, True, 3, 3, 0, 2),
        (2, 3, True, 3, 1, 2, 2),
        (3, 2, True, 2, 1, 0, 0),
        (4, 4, False, None, None, None, None),
        (5, 2, True, 2, 1, 1, 0),
    ],
    "contract_families": [
        ("A", "A", 2, True, 200),
        ("B", "B", 1, True, 260),
        ("C", "C", 1, False, 0),
        ("D", "D", 1, True, 0),
        ("OLD", "A", 2, False, 200),
    ],
    "draft_mapping_workbook": [
        ("COPA", 1, "Copa", "B", "current"),
        ("DOCA", 2, "Doca", "A", "current"),
        ("PATIO", 3, "Pátio", None, "open"),
        ("PONTE", 4, "Ponte", "D", "current"),
        ("SALA", 5, "Sala", "C", "history"),
        ("TORE", 6, "Tore", "B", "spelling"),
        ("TORRE", 7, "Torre", "B", "current"),
    ],
    "reconcile_subtotals": [(1, 4, 150, 2, 150, 0, True), (1, 7, 31, 1, 30, 1, False)],
    "reconcile_grand_totals": [
        (1, 180, 180, 181, 0, "balanced"),
        (2, None, 180, 0, None, "no_total"),
        (3, 200, 170, 0, 30, "differs"),
        (4, None, 90, 0, None, "no_total"),
        (5, None, 45, 0, None, "no_total"),
    ],
    "section_post_mismatches": [(1, 3, "Copa", 50, "B", 1, "Doca", "A")],
    "rows_lost_after_footer": [(1, 10, "DAN", DAN, "Doca", 9, 8, "")],
    "record_quality": [
        (1, 3, 0, 0, 0, 0, 0, 0, 3),
        (2, 3, 0, 0, 0, 0, 0, 0, 3),
        (3, 2, 0, 0, 0, 0, 0, 0, 2),
        (4, 3, 1, 0, 1, 1, 1, 0, 1),
        (5, 2, 0, 1, 0, 0, 0, 0, 1),
    ],
    "duplicate_reports": [(1, 1, 2, 3, 180), (2, 1, 2, 3, 180)],
    "check_report_periods": [
        (1, FEB, FEB, FEB_END, "match", 0),
        (2, MAR, None, None, "unknown", None),
        (3, MAR, FEB, FEB_END, "mismatch", 20),
        (4, MAY, None, None, "unknown", None),
        (5, MAY, None, None, "unknown", None),
    ],
    "missing_reports": [(1, APR, 0, MAR)],
    "layout_changes": [
        (3, 1, 2, ["name", "tax_id"], True, True),
        (4, 1, 3, ["name", "tax_id"], True, True),
    ],
    "resubmission_changes": [
        (3, CID, 2, "removed", 1, 0, 30, 0),
        (3, ANA, 2, "changed", 1, 1, 100, 120),
    ],
    "duplicate_payments": [(MAY, ANA, 2, 2, ["A", "B"], 140, 40)],
    "roster_changes": [
        ("A", FEB, 1, 0, 1, 0),
        ("A", MAR, 0, 0, 0, 1),
        ("A", MAY, 1, 0, 1, 0),
        ("B", FEB, 1, 0, 1, 0),
        ("B", MAR, 2, 1, 1, 0),
        ("B", APR, 0, 0, 0, 2),
        ("B", MAY, 1, 0, 1, 0),
        (NO_CONTRACT, FEB, 1, 0, 1, 0),
        (NO_CONTRACT, MAR, 0, 0, 0, 1),
        (NO_CONTRACT, MAY, 2, 0, 2, 0),
    ],
    "contract_transfers": [(MAR, "A", "B", 1, 120)],
    "benefit_spells": [
        (CID, FEB, FEB, 1, 30, None),
        (ANA, FEB, MAR, 2, 220, None),
        (ANA, MAY, MAY, 1, 140, 1),
        (BIA, FEB, MAR, 2, 100, None),
    ],
    "annual_statements": [
        (CID, 2025, "CID", 1, [NO_CONTRACT], 30),
        (SOMEBODY, 2025, "", 1, [NO_CONTRACT], -10),
        (MISTYPED, 2025, "ANA", 1, [NO_CONTRACT], 0),
        (ANA, 2025, "Ana", 3, ["A", "B"], 360),
        (BIA, 2025, "BIA", 2, ["B"], 100),
    ],
    "suggest_tax_id_fixes": [
        (1, "", SOMEBODY, "check_digit", 1, -10, None, 0),
        (1, "ANA", MISTYPED, "check_digit", 1, 0, ANA, 1),
        (1, "CID", CID, "check_digit", 1, 30, None, 0),
        (2, "EVA", "", "missing", 1, 5, None, 0),
    ],
    "contract_monthly_trend": [
        ("A", FEB, 1, 100, None, 100, approx(100 / 180)),
        ("A", MAR, 0, 0, -100, 100, 0),
        ("A", APR, 0, 0, 0, 100, None),
        ("A", MAY, 1, 100, 100, 200, approx(100 / 135)),
        ("B", FEB, 1, 50, None, 50, approx(50 / 180)),
        ("B", MAR, 2, 170, 120, 220, 1),
        ("B", APR, 0, 0, -170, 220, None),
        ("B", MAY, 1, 40, 40, 260, approx(40 / 135)),
        (NO_CONTRACT, FEB, 1, 30, None, 30, approx(30 / 180)),
        (NO_CONTRACT, MAR, 0, 0, -30, 30, 0),
        (NO_CONTRACT, APR, 0, 0, 0, 30, None),
        (NO_CONTRACT, MAY, 3, -5, -5, 25, approx(-5 / 135)),
    ],
    "spend_rollup": [
        ("all", None, None, None, 10, 5, 485),
        ("branch", FEB, "A", 1, 1, 1, 100),
        ("branch", FEB, "B", 1, 1, 1, 50),
        ("branch", FEB, NO_CONTRACT, 1, 1, 1, 30),
        ("branch", MAR, "B", 1, 2, 2, 170),
        ("branch", MAY, "A", 1, 1, 1, 100),
        ("branch", MAY, "B", 2, 1, 1, 40),
        ("branch", MAY, NO_CONTRACT, 1, 2, 2, -10),
        ("branch", MAY, NO_CONTRACT, 2, 1, 0, 5),
        ("contract", FEB, "A", None, 1, 1, 100),
        ("contract", FEB, "B", None, 1, 1, 50),
        ("contract", FEB, NO_CONTRACT, None, 1, 1, 30),
        ("contract", MAR, "B", None, 2, 2, 170),
        ("contract", MAY, "A", None, 1, 1, 100),
        ("contract", MAY, "B", None, 1, 1, 40),
        ("contract", MAY, NO_CONTRACT, None, 3, 2, -5),
        ("month", FEB, None, None, 3, 3, 180),
        ("month", MAR, None, None, 2, 2, 170),
        ("month", MAY, None, None, 5, 3, 135),
    ],
    "contract_year_matrix": [
        ("A", 2025, None, 100, None, None, 100, *[None] * 7, 200),
        ("B", 2025, None, 50, 170, None, 40, *[None] * 7, 260),
        (NO_CONTRACT, 2025, None, 30, None, None, -5, *[None] * 7, 25),
    ],
    "unmapped_backlog": [
        ("", "blank", 1, 1, -10, MAY, MAY, 4),
        ("PATIO", "listed", 1, 1, 0, MAY, MAY, 3),
        ("SALA", "dropped", 1, 1, 30, FEB, FEB, 1),
        ("TORE", "unknown", 1, 1, 5, MAY, MAY, 2),
    ],
    "unused_mapping_keys": [("PONTE", "D", None, False), ("TORRE", "B", None, True)],
    "consolidate_contract_workbooks": [
        (FEB, "A", 1, "A      02-2025.xlsx", 1, ANA, ANA, 100),
        (FEB, "B", 1, "B      02-2025.xlsx", 1, BIA, BIA, 50),
        (FEB, NO_CONTRACT, 1, "SEM_CONTRATO      02-2025.xlsx", 1, CID, CID, 30),
        (MAR, "B", 1, "B      03-2025.xlsx", 2, ANA, BIA, 170),
        (MAY, "A", 1, "A      05-2025.xlsx", 1, ANA, ANA, 100),
        (MAY, "B", 1, "B      05-2025.xlsx", 1, ANA, ANA, 40),
        (MAY, NO_CONTRACT, 1, "SEM_CONTRATO      05-2025.xlsx", 3, MISTYPED, "", -5),
    ],
}


@pytest.fixture(scope="module")
def results(spark, branch_tables, request):
    """Run the selected queries concurrently and yield their futures, keyed by query name."""
    queries = all_queries()
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query: rows(query(spark, branch_tables)), queries[name]
        )
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXPECTED[name]


def test_invalid_records_are_quarantined_once_with_all_errors(
    spark, branch_tables, tmp_path
):
    validation.record_quality(spark, branch_tables, str(tmp_path))
    partitions = {
        path.name: pq.read_table(path).to_pylist()
        for path in tmp_path.glob("records/*/pile=*")
    }
    assert len(partitions["pile=clean"]) == 10
    assert sorted(
        (row["report_id"], row["row_no"], row["faults"])
        for row in partitions["pile=quarantine"]
    ) == [
        (4, 2, ["bad_amount"]),
        (4, 3, ["no_name", "no_post", "negative"]),
        (5, 2, ["no_tax_id"]),
    ]
