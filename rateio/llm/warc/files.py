"""Read and write WARC files as DataFrames. Each file is streamed by a single task, one record at a time."""

import gzip
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rateio import storage
from rateio.plans.scratch import materialize
from rateio.plans.tasks import map_rows

# `http_head` holds the start line and headers of an HTTP message, including the terminating blank line.
RECORD_SCHEMA = (
    "record_type STRING, record_id STRING, date STRING, target_uri STRING, refers_to STRING, profile STRING,"
    " payload_digest STRING, content_type STRING, concurrent_to ARRAY<STRING>, http_head STRING, payload BINARY"
)

# Maps column names to WARC header names.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_CONCURRENT_TO = "WARC-Concurrent-To"
_HEADER_KEYS = [header.lower() for header in _HEADERS.values()]
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_MAX_LINE_BYTES = 1 << 24
_MAX_BLOCK_BYTES = (1 << 31) - 1


def write_archives(
    records: DataFrame, folder: str, *, file_bytes: int = 1 << 28, level: int = 1
) -> DataFrame:
    """Write records as gzip members to files of about `file_bytes`, and return each file's `path` and `n_records`.

    Headers are omitted for missing or null columns, a null payload is treated as empty, and extra columns are ignored.
    Line breaks in headers are percent-encoded. Files are written atomically, and retried tasks reuse the same names.
    """
    folder, run_id = (
        storage.qualify_path(records.sparkSession, folder),
        uuid.uuid4().hex[:12],
    )

    def write_partition(rows: Iterator) -> Iterator[tuple]:
        for file_idx, first_row in enumerate(rows):
            name = (
                f"{run_id}-{TaskContext.get().partitionId():06d}-{file_idx:03d}.warc.gz"
            )
            n_records = 0
            with storage.create_file(folder, name) as stream:
                for row in itertools.chain([first_row], rows):
                    stream.write(zlib.compress(row.content, level, wbits=31))
                    n_records += 1
                    if stream.tell() >= file_bytes:
                        break
            yield f"{folder}/{name}", n_records

    serialized = records.to(StructType.fromDDL(RECORD_SCHEMA)).select(
        _serialize_record().alias("content")
    )
    return materialize(
        map_rows(serialized, write_partition, "path STRING, n_records BIGINT"),
        "archive-files",
    )


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every .warc and .warc.gz file under `folder`."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return spark.read.load(
        storage.escape_glob(folder), format="binaryFile", **options
    ).select("path")


def read_archives(files: DataFrame) -> DataFrame:
    """Read the plain or gzipped WARC file at each `path`, returning `path`, `problem` and the record columns.

    A corrupt file yields the records before the error, followed by one row with only `path` and `problem` set.
    """

    def read_partition(rows: Iterator) -> Iterator[tuple]:
        for row in rows:
            with io.BufferedReader(storage.open_file(row.path), 1 << 20) as file:
                stream = (
                    gzip.GzipFile(fileobj=file, mode="rb")
                    if file.peek(2)[:2] == b"\x1f\x8b"
                    else file
                )
                try:
                    yield from (
                        (row.path, None, *record) for record in _parse_records(stream)
                    )
                except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                    yield row.path, str(error), *[None] * (len(_HEADERS) + 3)

    paths = files.select("path").dropna()
    n_partitions = min(
        max(paths.count(), 1),
        int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return map_rows(
        paths.repartition(n_partitions),
        read_partition,
        f"path STRING, problem STRING, {RECORD_SCHEMA}",
    )


def _serialize_record() -> Column:
    def format_header(header: str, value: Column) -> Column:
        for character, escape in (("\r", "%0D"), ("\n", "%0A")):
            value = F.replace(value, F.lit(character), F.lit(escape))
        return F.concat(F.lit(f"{header}: "), value)

    http_head, payload = (
        F.coalesce(F.col(name).cast("binary"), F.lit(b""))
        for name in ("http_head", "payload")
    )
    headers = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        *(format_header(header, F.col(name)) for name, header in _HEADERS.items()),
        F.transform(
            "concurrent_to", lambda record_id: format_header(_CONCURRENT_TO, record_id)
        ),
        format_header(
            "Content-Length",
            (F.octet_length(http_head) + F.octet_length(payload)).cast("string"),
        ),
    )
    return F.concat(
        headers.cast("binary"),
        F.lit(b"\r\n\r\n"),
        http_head,
        payload,
        F.lit(b"\r\n\r\n"),
    )


def _parse_records(stream: BinaryIO) -> Iterator[tuple]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("A record does not start with its version.")
        headers = _parse_headers(stream)
        header_map = dict(headers)
        length = int(header_map.get("content-length", -1))
        if not 0 <= length <= _MAX_BLOCK_BYTES:
            raise ValueError("A record has no usable Content-Length.")
        block = stream.read(length)
        if len(block) < length:
            raise EOFError("The file ends within a record.")
        separator = header_map.get("content-type", "").lower().startswith(
            "application/http"
        ) and _BLANK_LINE.search(block)
        payload_offset = separator.end() if separator else 0
        http_head = block[:payload_offset].decode(errors="replace") or None
        payload = block[payload_offset:]
        concurrent_to = [
            value for key, value in headers if key == _CONCURRENT_TO.lower()
        ]
        yield *map(header_map.get, _HEADER_KEYS), concurrent_to, http_head, payload


def _parse_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Parse headers up to the blank line into (lowercase name, value) pairs, unfolding indented continuation lines."""
    headers = []
    while line := stream.readline(_MAX_LINE_BYTES).rstrip().decode(errors="replace"):
        if line[0] in " \t" and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.lstrip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            headers.append((name.lower(), value.lstrip(" \t")))
    return headers
