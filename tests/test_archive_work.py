"""Test that the archive job avoids redundant work, keeps per-file overhead low and still detects corruption."""

import io
import random
import re
import zipfile
import zlib
from collections import namedtuple

import pytest

from rateio.jobs.inputs import Inputs
from rateio.jobs.resume import split_in_batches
from rateio.jobs.split import Export
from rateio.sinks import archives, xlsx
from tests import branches
from tests.helpers import final_plan, rows, write_tables

Book = namedtuple("Book", "report_id archive_name contract entry_name content")
Entry = namedtuple("Entry", "report_id contract entry_no path archive_bytes")


def make_book(contract: str, n_rows: int = 3) -> Book:
    # Synthetic data: random text compresses poorly, so a few rows produce a large file.
    random_bytes = random.Random(n_rows).randbytes
    rows_xml = (
        f"<row><t>{random_bytes(100).hex()}</t><v>{n}</v></row>".encode()
        for n in range(1, n_rows + 1)
    )
    return Book(
        1,
        "a.zip",
        contract,
        f"{contract}.xlsx",
        xlsx.build_workbook("T", (9,), rows_xml),
    )


def pack(output_dir, workbooks: list[Book]) -> list[Entry]:
    return [
        Entry(*entry)
        for entry in archives._write_archive_partition(
            f"file:{output_dir}", iter(workbooks)
        )
    ]


def test_run_parses_only_its_report_id_range(
    spark, branch_tables, tmp_path, written_frames
):
    progress_df = split_in_batches(
        spark, branch_tables, str(tmp_path), waves=2, stop_after=1
    )
    (last_id,) = rows(progress_df, "report_id")[-1]
    (records_df,) = (df for df in written_frames if "tax_id" in df.columns)
    assert re.search(rf"report_id#\d+L <= {last_id}\b", final_plan(records_df))


def test_single_batch_processes_all_pending_reports_without_ranking(
    spark, tmp_path, written_frames
):
    tables = branches.tables()
    # Synthetic data: duplicate every upload and add one that has no sheet.
    uploads = [*tables["report_uploads"] * 2, (9, *tables["report_uploads"][0][1:])]
    data_dir = write_tables(tmp_path / "in", **tables | {"report_uploads": uploads})
    expected = [(report_id, 1) for report_id in (1, 2, 3, 4, 5, 9)]
    for n_batches in (1, 10):
        assert (
            rows(
                split_in_batches(spark, data_dir, f"{tmp_path}/out", waves=n_batches),
                "report_id",
                "run_no",
            )
            == expected
        )
    assert not [df.columns for df in written_frames if "wave" in df.columns]


def test_workbook_rows_are_sorted_only_once(spark, branch_tables, tmp_path):
    plan = final_plan(
        Export.from_tables(Inputs(spark, branch_tables)).archives(str(tmp_path))
    )
    after_numbering, window, _ = plan.rpartition("MapInArrow")[2].partition("Window")
    assert window and "Sort" not in after_numbering


def test_small_archives_are_written_and_validated_without_zipfile(
    tmp_path, monkeypatch
):
    monkeypatch.delattr(zipfile, "ZipFile")
    entries = archives._read_archive_partition(
        iter(pack(tmp_path, [make_book("A"), make_book("Pátio", 400)]))
    )
    assert list(entries) == [
        (1, "A", "a.zip", 1, "A.xlsx", 1, "3"),
        (1, "Pátio", "a.zip", 2, "Pátio.xlsx", 398, "400"),
    ]


@pytest.mark.parametrize("n_rows", [3, 12_000])
def test_small_and_large_archives_round_trip_with_both_readers(tmp_path, n_rows):
    workbooks = [make_book("A\0B"), make_book("Pátio", n_rows), make_book("Z")]
    names = ["A", "Pátio.xlsx", "Z.xlsx"]
    manifest = pack(tmp_path, workbooks)
    with zipfile.ZipFile(tmp_path / "1/a.zip") as archive:
        assert archive.namelist() == names
        assert [archive.read(name) for name in names] == [
            content for *_, content in workbooks
        ]
    actual = [entry[4:] for entry in archives._read_archive_partition(iter(manifest))]
    assert actual == [
        ("A", 1, "3"),
        ("Pátio.xlsx", n_rows - 2, str(n_rows)),
        ("Z.xlsx", 1, "3"),
    ]


# Simulate corruption by truncating the file or flipping a bit in the sheet data.
@pytest.mark.parametrize(
    "damage", [lambda x: x[:-9], lambda x: x[:-600] + bytes([x[-600] ^ 1]) + x[-599:]]
)
def test_detects_corrupt_archive_and_workbook(tmp_path, damage):
    manifest = pack(tmp_path, [make_book("A")])
    path = tmp_path / "1/a.zip"
    path.write_bytes(damage(path.read_bytes()))
    with pytest.raises(zipfile.BadZipFile):
        list(archives._read_archive_partition(iter(manifest)))
    with pytest.raises((zipfile.BadZipFile, zlib.error)):
        xlsx.measure_sheet(damage(make_book("A").content))
