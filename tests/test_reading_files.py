"""Tests for workbook decoding and folder ingestion. The corrupt files are synthetic."""

import os
import zipfile
from contextlib import suppress
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pandas._libs.parsers import STR_NA_VALUES
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rateio.jobs import intake
from rateio.queries import files
from rateio.sinks.tables import StoredTable
from rateio.sources import folders
from rateio.sources.folders import read_folder, unpack_files
from rateio.sources.tables import SCHEMAS
from rateio.sources.workbooks import decode_sheets, sheet_rows
from tests import example
from tests.helpers import HEADER, assert_matches_sql, rows, run_sql, write_tables
from tests.workbook_files import build_xlsx_package, read_sheet, build_workbook


def reference_decode(
    file_id: int, content: bytes, sheet_name: str | None = None
) -> list[tuple]:
    decoded = []
    with suppress(zipfile.BadZipFile, KeyError, IndexError):
        for row_no, cells in read_sheet(content, sheet_name).items():
            if values := {
                col_idx: text
                for col_idx, text in cells.items()
                if text not in STR_NA_VALUES
            }:
                decoded.append(
                    (
                        file_id,
                        row_no,
                        [values.get(col_idx) for col_idx in range(max(values) + 1)],
                    )
                )
    return decoded


@pytest.fixture(scope="module")
def decoded_tables(sample_tables, tmp_path_factory) -> str:
    """Decode the sample files into tables so reference SQL can compute the expected output of the file jobs."""
    reports = pq.read_table(f"{sample_tables}/report_files.parquet").to_pylist()
    mappings = pq.read_table(f"{sample_tables}/mapping_files.parquet").to_pylist()
    return write_tables(
        tmp_path_factory.mktemp("decoded"),
        report_rows=[
            row
            for file in reports
            for row in reference_decode(file["file_id"], file["content"])
        ],
        report_uploads=[
            (file["file_id"], 1, file["file_name"], file["received_at"])
            for file in reports
        ],
        mapping_rows=[
            row
            for file in mappings
            for row in reference_decode(
                file["mapping_file_id"], file["content"], "POSTOS"
            )
        ],
        mapping_versions=[
            (file["mapping_file_id"], "repository", file["file_name"], file["saved_at"])
            for file in mappings
        ],
    )


def test_decodes_all_cell_types():
    shared_strings = '<si><t>N/A</t></si><si><r><t>so</t></r><r><t xml:space="preserve">ma </t></r><rPh><t>x</t></rPh></si>'
    markup = (
        '<row r="2"><c r="B2" t="s"><v>1</v></c><c r="C2" t="s"><v>0</v></c><c r="E2" s="1"/></row>'
        '<row r="3"><c r="A3" t="e"><v>#DIV/0!</v></c></row>'
        '<row r="7"><c><v>1.2345678901E+10</v></c><c><v>285.30000000000001</v></c>'
        "<c><v>1e22</v></c><c><v>1.5E-7</v></c></row>"
        '<row><c t="b"><v>0</v></c><c><f>1+1</f><v>2</v></c><c t="str"><f>A1</f><v> NA</v></c><c><f>A1</f></c></row>'
        '<row r="9"><c r="AA9" t="inlineStr"><is><t>a_x000D_b</t></is></c></row>'
    )
    assert list(
        sheet_rows(
            build_xlsx_package(
                {"first": markup, "second": "<row><c><v>1</v></c></row>"},
                shared_strings,
            )
        )
    ) == [
        (1, [None, "soma "]),
        (6, ["12345678901", "285.3", "10000000000000000000000", "0.00000015"]),
        (7, ["False", "2", " NA"]),
        (8, [None] * 26 + ["a\rb"]),
    ]


@pytest.mark.parametrize(
    "markup", [f'<row r="{10**30}"/>', '<row r="0"/>', '<row><c r="ZZZZZZZZ1"/></row>']
)
def test_rejects_out_of_range_row_or_cell_reference(markup):
    with pytest.raises(ValueError, match="no worksheet has"):
        list(sheet_rows(build_xlsx_package({"a": markup})))


def test_decodes_sheet_larger_than_read_buffer():
    sheet = [[f"linha {i}", "é" * (i % 50), "fim"] for i in range(8000)]
    assert list(sheet_rows(build_workbook(a=sheet))) == list(
        enumerate([cell or None for cell in row] for row in sheet)
    )


def test_folder_round_trip_preserves_file_metadata_and_content(
    spark, tmp_path, with_settings
):
    with_settings({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 1)
    names = ["a.xlsx", "a.xlsx", "../up: [1]*%", ".hidden", "_", "é" * 400, ""]
    file_rows = [
        (i - 1, name, dst_gap_time, name.encode()) for i, name in enumerate(names)
    ]
    manifest_df = unpack_files(
        spark.createDataFrame(file_rows, SCHEMAS["report_files"]),
        str(tmp_path / "in [box]"),
    )
    assert (
        rows(read_folder(spark, str(tmp_path / "in [box]"), manifest_df)) == file_rows
    )
    with pytest.raises(PySparkException, match="shares its id"):
        rows(
            read_folder(
                spark, str(tmp_path / "in [box]"), manifest_df.replace(0, 1, "file_id")
            )
        )


def test_listed_files_are_read_and_decoded_in_single_pass(
    spark, sample_tables, tmp_path, written_frames
):
    files_df = spark.read.parquet(f"{sample_tables}/report_files.parquet")
    from_listing = decode_sheets(unpack_files(files_df, str(tmp_path)))
    assert (
        written_frames[-1]
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("MapInArrow")
        == 1
    )
    from_table = decode_sheets(files_df)
    assert rows(from_listing.rows) == rows(from_table.rows)
    assert rows(from_listing.files) == rows(from_table.files)
    assert rows(from_listing.files, "file_id", "digest") == rows(
        files_df.select("file_id", F.sha2("content", 256))
    )


def test_missing_listed_file_fails_job_instead_of_being_marked_corrupt(spark, tmp_path):
    listing_df = spark.createDataFrame(
        [(1, "a.xlsx", None, f"file:{tmp_path}/a.xlsx")], folders.LISTING_SCHEMA
    )
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        decode_sheets(listing_df)


def test_large_folder_listing_is_distributed_across_tasks(
    spark, tmp_path, monkeypatch, written_frames
):
    monkeypatch.setattr(folders, "ENTRIES_PER_TASK", 10)
    paths = sorted(tmp_path / f"{i % 20}/{i % 3}/{i}.xlsx" for i in range(240))
    for path in paths:
        path.parent.mkdir(parents=True, exist_ok=True)
        path.touch()
    listing_df = folders.list_files(spark, str(tmp_path))
    assert (
        sorted(Path(path.removeprefix("file:")) for path, in rows(listing_df, "path"))
        == paths
    )
    partition_counts = (
        df.groupBy(F.spark_partition_id()).count().collect() for df in written_frames
    )
    assert (
        max(row["count"] for counts in partition_counts for row in counts)
        < len(paths) / 2
    )


def test_triage_classifies_and_quarantines_files_in_plain_folder(spark, tmp_path):
    valid_workbook = build_workbook(Listagem=example.REPORT)
    contents = {
        "good.xls": valid_workbook,
        "branch/copy.xlsx": valid_workbook,
        "empty.xlsx": b"",
        "cut.xlsx": valid_workbook[:200],
        "broken.xlsx": build_xlsx_package({"a": "<row><c><v>1</v></c></row><row><c"}),
        "blank.xlsx": build_workbook(a=[]),
        "header.xlsx": build_workbook(a=[HEADER]),
    }
    for mtime, (name, content) in enumerate(contents.items()):
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))

    results = {
        row.file_name: row
        for row in intake.triage_folder(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        ).collect()
    }

    assert {name: row.status for name, row in results.items()} == {
        "good.xls": "ok",
        "copy.xlsx": "ok",
        "empty.xlsx": "unreadable",
        "cut.xlsx": "unreadable",
        "broken.xlsx": "unreadable",
        "blank.xlsx": "bad_layout",
        "header.xlsx": "no_records",
    }
    assert all((row.detail is None) == (row.status == "ok") for row in results.values())
    assert {
        name: row.duplicate_of for name, row in results.items() if row.duplicate_of
    } == {"copy.xlsx": results["good.xls"].file_id}
    assert (results["good.xls"].n_records, results["good.xls"].total_amount) == (
        6,
        Decimal("2099.85"),
    )
    assert {
        (path.parent.name, path.read_bytes())
        for path in (tmp_path / "out/quarantine").rglob("*.xlsx")
    } == {
        (row.status, contents[name])
        for name, row in results.items()
        if row.status != "ok"
    }


def test_unusable_mapping_workbooks_are_reported_with_reason(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/good").write_bytes(
        build_workbook(Outra=[["x"]], POSTOS=example.MAPPING)
    )
    (tmp_path / "in/junk").write_bytes(b"<html>")
    (tmp_path / "in/renamed").write_bytes(build_workbook(Postos=example.MAPPING))
    (tmp_path / "in/narrow").write_bytes(
        build_workbook(POSTOS=[row[:2] for row in example.MAPPING])
    )
    lookup_df = intake.load_mapping_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert rows(lookup_df, "post_key", "contract") == [
        ("PATIO SUL", "BETA/2"),
        ("PORTARIA", "GAMA"),
        ("RECEPCAO NORTE", "ALFA"),
    ]
    assert rows(
        StoredTable(spark, f"{tmp_path}/out/unusable_files").read(),
        "file_name",
        "problem",
    ) == [
        ("junk", "unreadable"),
        ("narrow", "missing_columns"),
        ("renamed", "no_sheet"),
    ]


def test_scan_workbooks(spark, sample_tables, decoded_tables):
    assert rows(files.scan_workbooks(spark, sample_tables)) == rows(
        spark.read.parquet(f"{decoded_tables}/report_rows.parquet")
    )


def test_triage_counts_records_in_valid_files(spark, sample_tables, decoded_tables):
    valid_df = files.triage_report_files(spark, sample_tables).where("status = 'ok'")
    expected = run_sql(
        decoded_tables,
        "parse_reports",
        "SELECT report_id, count(*), sum(amount) FROM result GROUP BY 1",
    )
    assert rows(valid_df, "file_id", "n_records", "total_amount") == sorted(
        expected.fetchall()
    )


@pytest.mark.parametrize(
    ("query", "same_as"),
    [
        (files.load_mapping_files, "load_mapping"),
        (files.split_report_files, "split_reports"),
        (files.stream_report_files, "stream_contract_summary"),
    ],
)
def test_file_jobs_match_reference_sql_on_decoded_rows(
    spark, sample_tables, decoded_tables, query, same_as
):
    result_df = query(spark, sample_tables).withColumnsRenamed(
        {"file_id": "report_id", "mapping_file_id": "mapping_id"}
    )
    assert assert_matches_sql(result_df, decoded_tables, same_as) > 0
