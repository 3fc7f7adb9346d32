"""Write and verify one ZIP archive per report on the executors."""

import functools
import posixpath
import zipfile
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import attrgetter

from pyarrow import NativeFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio import storage
from rateio.functions.money import TOTAL
from rateio.plans.partitioning import repartition_for_fan_out
from rateio.plans.tasks import map_rows
from rateio.sinks import xlsx
from rateio.sinks.packages import (
    compress_part,
    build_package,
    parse_parts,
    decompress_part,
)

MANIFEST_SCHEMA = (
    "report_id BIGINT, contract STRING, entry_no INT, path STRING, archive_bytes BIGINT"
)

_ENTRIES_PER_TASK = 256
# Archives up to this size are buffered in memory and written or read in a single call.
_SMALL_ARCHIVE_BYTES = 1 << 20


def write_archives(workbooks: DataFrame, folder: str) -> DataFrame:
    """Return a lazy manifest that writes the archives to `folder/<report_id>/<archive_name>` when evaluated.

    A ZIP is a single file, so a single task writes it. That task only copies in the rendered workbooks without
    recompressing them; rendering is distributed across the cluster by contract upstream.
    """
    sorted_workbooks = workbooks.repartition("report_id").sortWithinPartitions(
        "report_id", "contract"
    )
    return map_rows(
        sorted_workbooks,
        functools.partial(
            _write_archive_partition,
            storage.qualify_path(workbooks.sparkSession, folder),
        ),
        MANIFEST_SCHEMA,
    )


def _write_archive_partition(folder: str, workbooks: Iterator) -> Iterator[tuple]:
    for (report_id, archive_name), report_workbooks in groupby(
        workbooks, attrgetter("report_id", "archive_name")
    ):
        relative_path = f"{report_id}/{archive_name}"
        with storage.create_file(folder, relative_path) as stream:
            contracts = _write_entries(stream, report_workbooks)
            archive_bytes = stream.tell()
        for entry_no, contract in enumerate(contracts, 1):
            yield report_id, contract, entry_no, f"{folder}/{relative_path}", archive_bytes


def _write_entries(stream: NativeFile, workbooks: Iterator) -> list[str]:
    """Write the workbooks as an archive and return their contracts."""
    buffered, buffered_bytes = [], 0
    for workbook in workbooks:
        buffered.append(workbook)
        buffered_bytes += len(workbook.content)
        if buffered_bytes > _SMALL_ARCHIVE_BYTES:
            return _stream_entries(stream, chain(buffered, workbooks))
    # Truncate entry names at the first null character to match `zipfile`.
    parts = [
        compress_part(
            workbook.entry_name.partition("\0")[0], [workbook.content], level=0
        )
        for workbook in buffered
    ]
    stream.write(build_package(parts))
    return [workbook.contract for workbook in buffered]


def _stream_entries(stream: NativeFile, workbooks: Iterator) -> list[str]:
    """Stream workbooks one at a time into an archive of any size and return their contracts."""
    contracts = []
    with zipfile.ZipFile(stream, "w") as archive:
        for workbook in workbooks:
            archive.writestr(
                xlsx.make_zip_entry(workbook.entry_name),
                workbook.content,
                compresslevel=0,
            )
            contracts.append(workbook.contract)
    return contracts


def read_archives(manifest: DataFrame) -> DataFrame:
    """Read back each manifest entry and return its archive name, entry name, record count and total amount."""
    partitioned_manifest = repartition_for_fan_out(
        manifest, "path", F.expr(f"entry_no DIV {_ENTRIES_PER_TASK}")
    )
    schema = (
        "report_id BIGINT, contract STRING, archive_name STRING, entry_no INT, entry_name STRING,"
        " n_records BIGINT, total_amount STRING"
    )
    entries = map_rows(
        partitioned_manifest.sortWithinPartitions("path", "entry_no"),
        _read_archive_partition,
        schema,
    )
    return entries.withColumn("total_amount", F.col("total_amount").cast(TOTAL))


def _read_archive_partition(manifest: Iterator) -> Iterator[tuple]:
    for path, entries in groupby(manifest, attrgetter("path")):
        with storage.open_file(path) as stream:
            archive_name, read_entry = posixpath.basename(path), _make_entry_reader(
                stream
            )
            for entry in entries:
                entry_name, content = read_entry(entry.entry_no - 1)
                n_lines, total = xlsx.measure_sheet(content)
                yield entry.report_id, entry.contract, archive_name, entry.entry_no, entry_name, n_lines - 2, total


def _make_entry_reader(stream: NativeFile) -> Callable[[int], tuple[str, bytes]]:
    """Return a function that reads an entry's name and content by index and verifies its checksum."""
    if stream.size() <= _SMALL_ARCHIVE_BYTES and (parts := parse_parts(stream.read())):
        return lambda index: (
            parts[index].name.decode(),
            b"".join(decompress_part(parts[index])),
        )
    archive = zipfile.ZipFile(stream)
    members = archive.infolist()
    return lambda index: (members[index].filename, archive.read(members[index]))


def find_corrupt_archives(archives: DataFrame) -> DataFrame:
    """Return the `report_id` of each archive that is missing from `path` or whose size differs from `archive_bytes`."""
    archive_files = archives.filter("path IS NOT NULL").select(
        "report_id", "path", "archive_bytes"
    )
    return map_rows(
        repartition_for_fan_out(archive_files, "report_id"),
        _find_corrupt_in_partition,
        "report_id BIGINT",
    )


def _find_corrupt_in_partition(archives: Iterator) -> Iterator[tuple]:
    return (
        (archive.report_id,)
        for archive in archives
        if storage.file_size(archive.path) != archive.archive_bytes
    )
