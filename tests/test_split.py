"""Tests for the output files of the archive jobs."""

import io
import os
import zipfile
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.dom import minidom

import pytest

from rateio.cli import main
from rateio.errors import MappingError
from rateio.jobs.inputs import Inputs
from rateio.jobs.resume import split_in_batches
from rateio.jobs.split import Export, split_folder, split_tables
from rateio.queries.exports import resume_split_reports
from rateio.sinks.archives import read_archives
from rateio.sinks.tables import StoredTable
from tests import example
from tests.helpers import HEADER, build_sheet_rows, rows, run_sql, write_tables
from tests.workbook_files import read_sheet, build_workbook


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "reports").mkdir()
    report_path = tmp_path / "reports/VA [06-2025].xlsx"
    report_path.write_bytes(build_workbook(Listagem=example.REPORT))
    os.utime(report_path, (0, datetime(2025, 6, 20).timestamp()))
    (tmp_path / "reports/strangers.xlsx").write_bytes(
        build_workbook(a=[HEADER, ["X", "1", "Lugar Nenhum", "", "1"]])
    )
    (tmp_path / "reports/empty.xlsx").touch()
    (tmp_path / "postos [1].xlsx").write_bytes(build_workbook(POSTOS=example.MAPPING))
    return tmp_path


@pytest.fixture(scope="module")
def three_reports(tmp_path_factory) -> str:
    sheets = {1: example.REPORT, 2: example.REPORT[:5], 3: example.REPORT[:9]}
    return write_tables(
        tmp_path_factory.mktemp("three"),
        report_rows=[
            row
            for report_id, sheet in sheets.items()
            for row in build_sheet_rows(report_id, sheet)
        ],
        report_uploads=[(1, 1, "va.xlsx", datetime(2025, 6, 20))],
        mapping_rows=build_sheet_rows(1, example.MAPPING),
        mapping_versions=[(1, "repository", "postos.xlsx", datetime(2025, 1, 1))],
    )


@pytest.fixture(scope="module")
def delivered(spark, three_reports, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("delivered")
    split_tables(spark, three_reports, str(output_dir), run_date=date(2030, 12, 31))
    return output_dir


def archives(output_dir: Path) -> dict[str, Path]:
    return {
        path.parent.name: path
        for path in (output_dir / "archives").rglob("*")
        if path.is_file()
    }


def test_workbooks_have_header_records_and_total(delivered):
    with zipfile.ZipFile(archives(delivered)["1"]) as archive:
        assert {entry.compress_type for entry in archive.infolist()} == {
            zipfile.ZIP_DEFLATED
        }
        sheets = [
            (name, list(read_sheet(archive.read(name)).values()))
            for name in archive.namelist()
        ]
    header = {0: "NOME", 1: "CPF", 2: "VALOR"}
    assert sheets == [
        (
            "ALFA      07-2025.xlsx",
            [
                header,
                {0: "PESSOA A", 1: "00000000100", 2: "525.1"},
                {0: "=PESSOA B", 1: "00000000200", 2: "1234.5"},
                {1: "TOTAL", 2: "1759.6"},
            ],
        ),
        (
            "BETA_2      07-2025.xlsx",
            [
                header,
                {0: "PESSOA C", 2: "300.25"},
                {1: "00000000400", 2: "0"},
                {1: "TOTAL", 2: "300.25"},
            ],
        ),
        (
            "SEM_CONTRATO      07-2025.xlsx",
            [
                {0: "NOME", 1: "CPF", 2: "POSTO", 3: "VALOR"},
                {0: "PESSOA A", 1: "00000000100", 2: "Depósito", 3: "-10"},
                {0: "PESSOA E", 1: "00000000500", 3: "50"},
                {2: "TOTAL", 3: "40"},
            ],
        ),
    ]


def test_tax_ids_are_formatted_as_text_and_amounts_as_currency(delivered):
    with zipfile.ZipFile(archives(delivered)["1"]) as archive:
        workbook = zipfile.ZipFile(io.BytesIO(archive.read(archive.namelist()[0])))
    parts = {
        name: minidom.parseString(workbook.read(name)) for name in workbook.namelist()
    }
    styles = parts["xl/styles.xml"]
    sheet = parts["xl/worksheets/sheet1.xml"]
    format_codes = {
        item.getAttribute("numFmtId"): item.getAttribute("formatCode")
        for item in styles.getElementsByTagName("numFmt")
    }
    format_ids = [
        style.getAttribute("numFmtId")
        for style in styles.getElementsByTagName("cellXfs")[0].childNodes
    ]
    cell_formats = {
        cell.getAttribute("r"): format_ids[int(cell.getAttribute("s"))]
        for cell in sheet.getElementsByTagName("c")
    }

    assert cell_formats["B2"] == "49"
    assert all(
        format_codes[cell_formats[address]].startswith('"R$" #,##0.00')
        for address in ("C2", "C4")
    )
    assert not sheet.getElementsByTagName("f")
    declared_parts = [
        item.getAttribute("PartName")
        for item in parts["[Content_Types].xml"].getElementsByTagName("Override")
    ]
    assert {name.lstrip("/") for name in declared_parts} <= set(parts)


def test_archive_name_uses_run_date_only_for_reports_without_upload(delivered):
    assert {
        report_id: path.name for report_id, path in archives(delivered).items()
    } == {
        "1": "RELATORIO VA POR CONTRATO 07-2025.zip",
        "2": "RELATORIO VA POR CONTRATO 01-2031.zip",
        "3": "RELATORIO VA POR CONTRATO 01-2031.zip",
    }


def test_rerun_overwrites_archives_and_tables(spark, three_reports, delivered):
    original_contents = {
        path: path.read_bytes() for path in archives(delivered).values()
    }
    archives(delivered)["2"].write_bytes(b"made-up damage")
    split_tables(spark, three_reports, str(delivered), run_date=date(2030, 12, 31))
    assert {
        path: path.read_bytes() for path in archives(delivered).values()
    } == original_contents
    row_counts = {
        name: StoredTable(spark, f"{delivered}/{name}").read().count()
        for name in ("status", "summary", "unmapped_posts")
    }
    assert row_counts == {"status": 3, "summary": 6, "unmapped_posts": 2}


def test_report_over_sheet_row_limit_is_flagged_not_truncated(
    spark, three_reports, tmp_path
):
    inputs = Inputs(spark, three_reports)
    export = Export.plan(
        inputs.stored_records(),
        inputs.reports.verdicts(),
        inputs.lookup,
        inputs.uploads,
        None,
        1,
    )
    written_df = export.deliver_unzipped(str(tmp_path))
    assert rows(written_df, "report_id", "contract") == [(2, "ALFA")]
    status_df = StoredTable(spark, f"{tmp_path}/status").read()
    assert rows(status_df, "report_id", "status") == [
        (1, "too_large"),
        (2, "ok"),
        (3, "too_large"),
    ]


def test_cli_applies_year_and_without_unmapped_options(spark, inbox):
    path_args = [
        "--reports",
        f"{inbox}/reports",
        "--mapping",
        f"{inbox}/postos [1].xlsx",
        "--output",
        f"{inbox}/out",
    ]
    assert (
        main(["split-files", *path_args, "--year", "2031", "--without-unmapped"]) == 0
    )
    (path,) = archives(inbox / "out").values()
    assert zipfile.ZipFile(path).namelist() == [
        "ALFA      07-2031.xlsx",
        "BETA_2      07-2031.xlsx",
    ]
    assert rows(
        StoredTable(spark, f"{inbox}/out/status").read(),
        "file_name",
        "status",
        "withheld_amount",
    ) == [
        ("VA [06-2025].xlsx", "ok", Decimal(40)),
        ("empty.xlsx", "unreadable", Decimal(0)),
        ("strangers.xlsx", "nothing_to_export", Decimal(1)),
    ]


def test_archives_match_manifest_after_rerun_with_different_settings(spark, inbox):
    def run_split(**settings) -> list[tuple]:
        manifest_df = split_folder(
            spark,
            f"{inbox}/reports",
            f"{inbox}/postos [1].xlsx",
            f"{inbox}/out",
            **settings,
        )
        return rows(manifest_df.select("path").distinct())

    assert len(run_split(month=6)) == 2
    rerun_paths = run_split(month=7, include_unmapped=False)
    assert [
        (f"file:{path}",) for path in (inbox / "out/archives").rglob("*.zip")
    ] == rerun_paths
    assert [path.name[-11:] for path in archives(inbox / "out").values()] == [
        "07-2025.zip"
    ]
    assert len(list((inbox / "out/archives_superseded").rglob("*06-*.zip"))) == 2


def test_hidden_and_similarly_named_files_are_each_processed(spark, tmp_path):
    names = [
        ".va.xlsx",
        "12_20250620T103000_va.xlsx",
        "12_20250720T103000_va.xlsx",
        "_va.xlsx",
    ]
    (tmp_path / "in").mkdir()
    for name in names:
        (tmp_path / "in" / name).write_bytes(build_workbook(a=example.REPORT))
    (tmp_path / "postos.xlsx").write_bytes(build_workbook(POSTOS=example.MAPPING))
    manifest_df = split_folder(
        spark, f"{tmp_path}/in", f"{tmp_path}/postos.xlsx", f"{tmp_path}/out"
    )
    assert len(archives(tmp_path / "out")) == 4
    assert rows(read_archives(manifest_df), "n_records") == [(2,)] * 12
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/status"), "file_name", "status"
    ) == [(name, "ok") for name in names]
    metrics = rows(
        spark.read.parquet(f"{tmp_path}/out/figures"),
        "n_contracts",
        "mapping_size",
        "period_text",
    )
    assert metrics == [(2, 3, "01/07/2025 a 31/07/2025")] * 4


def test_cli_passes_date_options_to_queries(spark, three_reports, tmp_path):
    path_args = ["--tables", three_reports, "--output", str(tmp_path)]
    assert main(["query", "export_names", *path_args, "--run-date", "2040-12-31"]) == 0
    assert ("RELATORIO VA POR CONTRATO 01-2041.zip",) in rows(
        spark.read.parquet(f"{tmp_path}/result"), "archive_name"
    )
    assert (
        main(
            [
                "query",
                "forecast_contract_spend",
                *path_args,
                "--target-month",
                "2025-08",
            ]
        )
        == 0
    )
    assert ("SEM_CONTRATO", 40) in rows(
        spark.read.parquet(f"{tmp_path}/result"), "contract", "previous_amount"
    )


@pytest.mark.parametrize(
    "mapping", ["reports/strangers.xlsx", "reports/empty.xlsx", "absent.xlsx"]
)
def test_writes_no_output_without_valid_mapping(spark, inbox, mapping):
    with pytest.raises(MappingError):
        split_folder(spark, f"{inbox}/reports", f"{inbox}/{mapping}", f"{inbox}/out")
    assert not (inbox / "out").exists()


def test_rejects_directory_with_multiple_mappings(spark, inbox):
    (inbox / "mappings").mkdir()
    for name in ("old.xlsx", "new.xlsx"):
        (inbox / "mappings" / name).write_bytes(build_workbook(POSTOS=example.MAPPING))
    with pytest.raises(MappingError, match="there are 2"):
        split_folder(spark, f"{inbox}/reports", f"{inbox}/mappings", f"{inbox}/out")


def test_cli_reports_invalid_arguments(spark, tmp_path, capsys):
    assert (
        main(
            [
                "triage",
                "--reports",
                f"{tmp_path}/nowhere",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 1
    )
    assert "Path does not exist" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(
            [
                "resume",
                "--tables",
                str(tmp_path),
                "--output",
                f"{tmp_path}/out",
                "--waves",
                "0",
            ]
        )
    assert "--waves: must be from 1" in capsys.readouterr().err


@pytest.mark.parametrize("setting", [{"month": 13}, {"year": 2019}])
def test_rejects_out_of_range_settings(spark, inbox, setting):
    with pytest.raises(ValueError, match="must be from"):
        split_folder(
            spark,
            f"{inbox}/reports",
            f"{inbox}/postos [1].xlsx",
            f"{inbox}/out",
            **setting,
        )


def test_restart_reprocesses_only_incomplete_or_corrupt_archives(
    spark, three_reports, tmp_path
):
    def run_split(**options) -> list[tuple]:
        progress_df = split_in_batches(
            spark, three_reports, str(tmp_path), date(2025, 6, 1), **options
        )
        return rows(progress_df, "report_id", "n_records", "run_no")

    def get_mtimes() -> dict[str, int]:
        return {
            report_id: path.stat().st_mtime_ns
            for report_id, path in archives(tmp_path).items()
        }

    assert run_split(waves=3, stop_after=2) == [(1, 6, 1), (2, 1, 1)]
    first_mtimes = get_mtimes()

    # Simulate corruption: truncate a committed archive and leave an uncommitted one partially written.
    committed_archive = archives(tmp_path)["2"]
    committed_archive.write_bytes(committed_archive.read_bytes()[:50])
    (tmp_path / "archives/3").mkdir()
    (tmp_path / "archives/3" / committed_archive.name).write_bytes(b"PK")

    expected_progress = [(1, 6, 1), (2, 1, 2), (3, 3, 2)]
    assert run_split(waves=1) == expected_progress
    second_mtimes = get_mtimes()
    assert second_mtimes["1"] == first_mtimes["1"]
    assert all(
        zipfile.ZipFile(path).testzip() is None for path in archives(tmp_path).values()
    )
    assert (run_split(), get_mtimes()) == (expected_progress, second_mtimes)


def test_source_scan_count_does_not_grow_with_batch_count(
    spark, three_reports, tmp_path, written_frames
):
    assert split_in_batches(spark, three_reports, str(tmp_path), waves=3).count() == 3
    assert sum("report_rows" in "".join(df.inputFiles()) for df in written_frames) == 2


def test_resumed_split_matches_single_run(spark, awkward_tables):
    progress_df = resume_split_reports(spark, awkward_tables)
    statuses = run_sql(
        awkward_tables, "report_status", "SELECT report_id, status FROM result"
    ).fetchall()
    query = "SELECT report_id, count(*), sum(n_records), sum(total_amount) FROM result GROUP BY 1"
    metrics = {
        report_id: rest
        for report_id, *rest in run_sql(
            awkward_tables, "split_reports", query
        ).fetchall()
    }
    assert rows(progress_df.drop("run_no")) == sorted(
        (*report, *metrics.get(report[0], (0, 0, 0))) for report in statuses
    )
    assert set(rows(progress_df, "run_no")) == {(1,), (2,)}
