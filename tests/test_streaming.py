"""Tests for streaming jobs with late, duplicate and interrupted batches. The job is restarted for each batch."""

import uuid
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rateio.cli import main
from rateio.sinks.tables import StoredTable
from rateio.sources.tables import SCHEMAS
from rateio.streaming.contract_summary import ContractSummaryStream
from rateio.streaming.job import BatchTable
from rateio.streaming.mapping_updates import MappingUpdateStream
from rateio.streaming.replay import replay_rows
from rateio.streaming.uploads import (
    MonthlyTotalsStream,
    UnmappedAlertStream,
    UploadSessionStream,
)
from tests import example
from tests.helpers import HEADER, MAPPING_HEADER, build_sheet_rows, rows, write_rows
from tests.workbook_files import build_workbook


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory for functions that run a streaming job on a batch of table rows and return its result."""

    def make_runner(job_class, table_name: str, *job_args):
        def run_batch(*batch_rows: tuple, crash: bool = False) -> list[tuple]:
            write_rows(
                tmp_path / "inbox" / f"{uuid.uuid4()}.parquet",
                table_name,
                list(batch_rows),
            )
            stream_df = spark.readStream.schema(SCHEMAS[table_name]).parquet(
                f"{tmp_path}/inbox"
            )
            if crash:
                with pytest.raises(StreamingQueryException):
                    make_crashing_job(job_class)(
                        spark, f"{tmp_path}/out", *job_args
                    ).catch_up(stream_df)
            job = job_class(spark, f"{tmp_path}/out", *job_args)
            job.catch_up(stream_df)
            return rows(job.result())

        return run_batch

    return make_runner


def make_crashing_job(job_class):
    """Return a job subclass that fails after writing a batch but before Spark commits it to the checkpoint."""

    class CrashingJob(job_class):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise ConnectionError("made-up failure")

    return CrashingJob


def make_upload(report_id: int, hour: int, minute: int = 0) -> tuple:
    return report_id, 1, "va.xlsx", make_timestamp(hour, minute)


def make_timestamp(hour: int, minute: int = 0) -> datetime:
    return datetime(2025, 6, 20, hour, minute)


@pytest.fixture
def assigned_totals(spark):
    totals = [
        (1, "DOCA", "SEM_CONTRATO", 2, Decimal(20)),
        (2, "DOCA", "SEM_CONTRATO", 1, Decimal(5)),
        (3, "COPA", "A", 1, Decimal(7)),
    ]
    return spark.createDataFrame(
        totals,
        "report_id LONG, post_key STRING, contract STRING, n_records LONG, total_amount DECIMAL(34, 6)",
    )


def test_late_headers_and_footers_update_summary(spark, feed):
    lookup_df = spark.createDataFrame(
        [("DOCA", "A"), ("COPA", "B")], "post_key STRING, contract STRING"
    )
    run_batch = feed(ContractSummaryStream, "report_rows", lookup_df)
    large_row_no = 10**9

    assert (
        run_batch(
            (1, 20, ["X", "1", "Doca", "Copa", "1"]),
            (1, large_row_no, ["Y", "2", "Doca", "Sala", "2"]),
        )
        == []
    )
    assert run_batch((1, 5, HEADER), crash=True) == [(1, "A", 2, 3)]
    # Once a header arrives on an earlier row, the original becomes a repeated header and counts as a record.
    assert run_batch((1, 2, ["NOME", "CPF", "LOTE", "POSTO", "VALOR"])) == [
        (1, "B", 1, 1),
        (1, "SEM_CONTRATO", 2, 2),
    ]
    assert run_batch((1, large_row_no // 2, ["Empresa: X"])) == [
        (1, "B", 1, 1),
        (1, "SEM_CONTRATO", 1, 0),
    ]
    assert run_batch((1, 0, ["NOME", "CPF"])) == []


def test_late_row_reads_only_its_report_bucket(spark, feed, tmp_path):
    lookup_df = spark.createDataFrame(
        [("DOCA", "A")], "post_key STRING, contract STRING"
    )
    run_batch = feed(ContractSummaryStream, "report_rows", lookup_df)
    data_row = ["X", "1", "Doca", "L", "1"]
    run_batch(
        *(
            row
            for report_id in range(20)
            for row in build_sheet_rows(report_id, [HEADER, data_row])
        )
    )

    # Corrupt the files that do not contain the report to verify that they are not read.
    tables_by_path = {
        path: pq.ParquetFile(path).read()
        for path in (tmp_path / "out/sheet_rows").rglob("*.parquet")
    }
    unrelated_paths = [
        path
        for path, table in tables_by_path.items()
        if 7 not in table["report_id"].to_pylist()
    ]
    assert len(unrelated_paths) > 5
    for path in unrelated_paths:
        path.write_bytes(b"damaged")
    assert run_batch((7, 2, data_row))[6:9] == [
        (6, "A", 1, 1),
        (7, "A", 2, 2),
        (8, "A", 1, 1),
    ]


def test_interrupted_backfill_resumes_from_existing_output(spark, tmp_path):
    upload_rows = [(*make_upload(i, 9, i), None, None, None, None) for i in range(12)]
    uploads_df = spark.createDataFrame(upload_rows, SCHEMAS["report_uploads"])
    with pytest.raises(StreamingQueryException):
        replay_rows(
            make_crashing_job(UploadSessionStream)(spark, str(tmp_path)),
            uploads_df,
            ["report_id"],
        )
    for _ in range(2):
        sessions_df = replay_rows(
            UploadSessionStream(spark, str(tmp_path)), uploads_df, ["report_id"]
        )
        assert rows(sessions_df) == [
            (1, make_timestamp(9), make_timestamp(9, 11), 12, 11)
        ]
    assert spark.read.parquet(f"{tmp_path}/inbox/*").count() == 12


def test_batch_table_is_compacted_after_commit_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rateio.streaming.job._COMMITS_BEFORE_COMPACTION", 3)
    table = BatchTable(spark, str(tmp_path))
    for batch_id in (0, 1, 2, 3, 3, 4):
        table.append_batch(batch_id, spark.range(batch_id, batch_id + 1))
    assert (rows(table.read()), len(list(tmp_path.glob("commit=*")))) == (
        rows(spark.range(5)),
        2,
    )


def test_corrected_upload_replaces_earlier_totals(feed, assigned_totals):
    run_batch = feed(MonthlyTotalsStream, "report_uploads", assigned_totals)
    july = date(2025, 7, 1)
    assert run_batch(make_upload(2, 10)) == [(july, "SEM_CONTRATO", 1, 1, 5)]
    assert run_batch(make_upload(1, 9), make_upload(2, 10), make_upload(99, 23)) == [
        (july, "SEM_CONTRATO", 1, 1, 5)
    ]
    assert run_batch(make_upload(3, 10), crash=True) == [(july, "A", 1, 1, 7)]


def test_unmapped_alerts_deduplicate_uploads(feed, assigned_totals):
    run_batch = feed(UnmappedAlertStream, "report_uploads", assigned_totals)
    assert run_batch(make_upload(2, 10), make_upload(2, 10), crash=True) == [
        ("DOCA", 2, make_timestamp(10), 1, 1, 5)
    ]
    assert run_batch(
        make_upload(1, 9), make_upload(2, 10), make_upload(3, 8), crash=True
    ) == [("DOCA", 1, make_timestamp(9), 2, 3, 25)]


def test_late_upload_merges_two_sessions(feed):
    run_batch = feed(UploadSessionStream, "report_uploads")
    assert run_batch(make_upload(1, 9), make_upload(2, 10)) == [
        (1, make_timestamp(9), make_timestamp(9), 1, 1),
        (1, make_timestamp(10), make_timestamp(10), 1, 2),
    ]
    assert run_batch(make_upload(3, 9, 30), make_upload(1, 9), crash=True) == [
        (1, make_timestamp(9), make_timestamp(10), 3, 2)
    ]
    assert run_batch(make_upload(4, 9, 5), make_upload(5, 10, 31)) == [
        (1, make_timestamp(9), make_timestamp(10), 4, 2),
        (1, make_timestamp(10, 31), make_timestamp(10, 31), 1, 5),
    ]


def test_applies_only_newer_valid_default_mappings(spark, feed, tmp_path):
    records_df = spark.createDataFrame(
        [(1, "Doca", Decimal(5))], "report_id LONG, post STRING, amount DECIMAL(24, 6)"
    )
    mapping_rows = [
        row
        for mapping_id in (1, 2, 3, 4)
        for row in build_sheet_rows(
            mapping_id, [MAPPING_HEADER, ["DOCA", f"V{mapping_id}"]]
        )
    ]
    run_batch = feed(
        MappingUpdateStream,
        "mapping_versions",
        records_df,
        spark.createDataFrame(mapping_rows, SCHEMAS["mapping_rows"]),
    )

    assert (
        run_batch(
            (4, "upload", "x", make_timestamp(20)),
            (9, "repository", "x", make_timestamp(21)),
        )
        == []
    )
    assert run_batch((2, "repository", "x", make_timestamp(10))) == [("V2", 2, 1, 1, 5)]
    assert run_batch((1, "repository", "x", make_timestamp(10))) == [("V2", 2, 1, 1, 5)]
    assert run_batch((3, "repository", "x", make_timestamp(10)), crash=True) == [
        ("V3", 3, 1, 1, 5)
    ]
    assert rows(
        StoredTable(spark, f"{tmp_path}/out/versions").read().filter("NOT is_usable"),
        "mapping_id",
    ) == [(9,)]


def test_watch_processes_each_file_exactly_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "postos.xlsx").write_bytes(build_workbook(POSTOS=example.MAPPING))
    command = [
        "watch",
        "--reports",
        f"{tmp_path}/in",
        "--mapping",
        f"{tmp_path}/postos.xlsx",
        "--output",
        f"{tmp_path}/out",
    ]
    report = build_workbook(a=example.REPORT)
    for new_files in ({"_a.xlsx": report}, {"b.xlsx": report}, {"empty.xlsx": b""}, {}):
        for name, content in new_files.items():
            (tmp_path / "in" / name).write_bytes(content)
        assert main(command) == 0

    assert StoredTable(spark, f"{tmp_path}/out/records").read().count() == 2 * len(
        example.RECORDS
    )
    status_df = StoredTable(spark, f"{tmp_path}/out/status").read()
    assert rows(status_df, "file_name", "status") == [
        ("_a.xlsx", "ok"),
        ("b.xlsx", "ok"),
        ("empty.xlsx", "unreadable"),
    ]
    assert len(list((tmp_path / "out/quarantine/unreadable").iterdir())) == 1
