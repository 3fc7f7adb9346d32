"""Test the output files: archives built with per-upload mappings, monthly workbooks and mapping drafts."""

import zipfile
from datetime import datetime
from pathlib import Path

import pytest

from rateio.errors import MappingError
from rateio.jobs.consolidate import consolidate_ledger
from rateio.jobs.inputs import Inputs
from rateio.jobs.intake import load_mapping_folder
from rateio.jobs.mapping_draft import write_draft
from rateio.jobs.resume import split_in_batches
from rateio.operators.exports import with_export_names
from rateio.queries import exports
from rateio.sinks.tables import StoredTable
from rateio.sinks.workbooks import summarise_workbooks
from tests import branches
from tests.branches import MAY, MISTYPED, SOMEBODY
from tests.helpers import MAPPING_HEADER, build_sheet_rows, rows, write_tables
from tests.workbook_files import read_sheet


def list_files(directory: Path) -> list[tuple]:
    return sorted((f"file:{path}",) for path in directory.rglob("*") if path.is_file())


def test_splits_each_upload_with_its_own_mapping_when_current_mapping_is_invalid(
    spark, tmp_path
):
    tables = branches.tables()
    tables["mapping_versions"].append(
        (9, "repository", "empty.xlsx", datetime(2026, 1, 1))
    )
    tables["report_rows"] += build_sheet_rows(
        6, branches.REPORTS[5]
    ) + build_sheet_rows(7, branches.REPORTS[5])
    tables["report_uploads"].append((7, 3, "va.xlsx", datetime(2020, 1, 1)))
    data_dir = write_tables(tmp_path / "in", **tables)

    entries_df = exports.split_with_upload_mappings(spark, data_dir, f"{tmp_path}/out")
    assert rows(
        entries_df, "report_id", "contract", "used_mapping_id", "total_amount"
    ) == [
        (1, "B", 1, 50),
        (1, "C", 1, 30),
        (1, "OLD", 1, 100),
        (2, "SEM_CONTRATO", 3, 80),
        (2, "U", 3, 100),
        (3, "B", 2, 170),
        (5, "B", 2, 40),
        (5, "SEM_CONTRATO", 2, 5),
    ]
    status_df = StoredTable(spark, f"{tmp_path}/out/status").read()
    assert rows(
        status_df.filter("status != 'ok'"), "report_id", "used_mapping_id", "status"
    ) == [(4, 4, "bad_mapping"), (6, None, "no_upload"), (7, None, "bad_mapping")]
    progress_df = split_in_batches(
        spark, data_dir, f"{tmp_path}/waves", waves=1, upload_mappings=True
    )
    assert rows(progress_df, "report_id", "status") == rows(
        status_df, "report_id", "status"
    )
    assert (
        zipfile.ZipFile(next(tmp_path.glob("waves/archives/2/*"))).namelist()[-1]
        == "U      03-2025.xlsx"
    )


def test_oversized_month_is_split_into_parts_and_rerun_leaves_no_stale_workbooks(
    spark, branch_tables, tmp_path
):
    ledger_df = Inputs(spark, branch_tables).ledger()
    manifest_df = consolidate_ledger(ledger_df, str(tmp_path), sheet_records=2)
    predicate = f"benefit_month = '{MAY}' AND contract = 'SEM_CONTRATO'"
    assert rows(
        summarise_workbooks(manifest_df)
        .filter(predicate)
        .drop("benefit_month", "contract")
    ) == [
        (1, "SEM_CONTRATO      05-2025.xlsx", 2, MISTYPED, SOMEBODY, -10),
        (2, "SEM_CONTRATO  (2)      05-2025.xlsx", 1, "", "", 5),
    ]
    assert list(
        read_sheet(next(tmp_path.glob("workbooks/2025-05/*(2)*")).read_bytes()).values()
    ) == [
        {0: "NOME", 1: "CPF", 2: "POSTO", 3: "VALOR"},
        {0: "EVA", 2: "Tore", 3: "5"},
        {2: "TOTAL", 3: "5"},
    ]
    sources_df = StoredTable(spark, f"{tmp_path}/sources").read()
    assert rows(sources_df.filter(predicate), "part_no", "report_id", "n_records") == [
        (1, 4, 2),
        (2, 5, 1),
    ]

    manifest_df = consolidate_ledger(ledger_df.filter("contract != 'B'"), str(tmp_path))
    assert list_files(tmp_path / "workbooks") == rows(manifest_df, "path")
    assert len(list_files(tmp_path / "workbooks_superseded")) == 4


def test_long_and_colliding_file_names_stay_unique_and_keep_month(spark, tmp_path):
    contracts = ["É" * 200 + "1", "É" * 200 + "2", "x" * 237, "A/B", "a:b"]
    tables = branches.tables() | {
        "report_rows": build_sheet_rows(
            5,
            [branches.HEADER, *(["X", "1", str(post), "L", "1"] for post in range(5))],
        ),
        "mapping_rows": build_sheet_rows(
            2,
            [
                MAPPING_HEADER,
                *([str(post), name] for post, name in enumerate(contracts)),
            ],
        ),
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    for job, n_standard_suffixes in (
        (exports.export_workbooks, 4),
        (exports.consolidate_contract_workbooks, 5),
    ):
        job(spark, data_dir, str(tmp_path / job.__name__))
        names = {
            path.name.lower()
            for path in (tmp_path / job.__name__).rglob("*05-2025*.xlsx")
        }
        assert (
            len(names),
            sum(name.endswith("      05-2025.xlsx") for name in names),
        ) == (5, n_standard_suffixes)
        assert f"{'x' * 237}      05-2025.xlsx" in names


def test_sheet_titles_have_no_leading_or_trailing_apostrophe(spark):
    data = [(1, contract, MAY) for contract in ("'D'Or'", "[" + "x" * 29 + "'s")]
    result_df = with_export_names(
        spark.createDataFrame(
            data, "report_id LONG, contract STRING, benefit_month DATE"
        )
    )
    assert rows(result_df, "sheet_title") == [("_D'Or_",), ("_" + "x" * 29 + "_",)]


def test_multi_workbook_draft_round_trips_edge_case_entries(spark, tmp_path):
    data = [
        ("007", "007", "007", "current"),
        ("=A B", "=a\x1cb", "x\x01_x0041_", "current"),
        ("DOCA", "Doca", "", "current"),
        ("N/A", "N/A", "NULL", "current"),
        ("SALA", "Sala", None, "open"),
    ]
    entries_df = spark.createDataFrame(
        data, "post_key STRING, post STRING, contract STRING, source STRING"
    )
    lookup_df = entries_df.dropna().select("post_key", "contract")
    draft_df = write_draft(entries_df, lookup_df, str(tmp_path), sheet_lines=2)
    assert rows(draft_df) == [
        (key, line_no, *rest) for line_no, (key, *rest) in enumerate(data, 1)
    ]
    assert len(list_files(tmp_path / "draft")) == 3
    assert rows(
        load_mapping_folder(spark, f"{tmp_path}/draft", f"{tmp_path}/loaded"),
        *lookup_df.columns,
    ) == rows(lookup_df)
    with pytest.raises(MappingError, match="does not keep"):
        write_draft(entries_df.filter("post_key != 'DOCA'"), lookup_df, str(tmp_path))
