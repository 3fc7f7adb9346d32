"""Decode a table of workbook files into sheet rows. Each file is decoded by the task that reads it."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.conventions import MAPPING_SHEET, NA_VALUES
from rateio.errors import SheetNotFoundError
from rateio.plans.concurrency import run_concurrently
from rateio.plans.scratch import materialize
from rateio.plans.tasks import map_rows
from rateio.sources import xls, xlsx
from rateio.sources.cell_types import Error
from rateio.sources.folders import distribute_files, read_files

_DECODED_SCHEMA = (
    "file_id BIGINT, row_no BIGINT, cells ARRAY<STRING>,"
    " odd_cells ARRAY<STRUCT<place: INT, kind: STRING, cell_text: STRING>>,"
    " file_name STRING, received_at TIMESTAMP_NTZ, digest STRING, problem STRING, detail STRING"
)


@dataclass(frozen=True)
class Sheets:
    """The result of decoding one sheet per workbook.

    `rows` has `file_id`, `row_no` and `cells` for every non-blank sheet row. `files` has one row per file: its name,
    timestamp and content `digest`, plus a `problem` ('unreadable' or 'no_sheet') and `detail` if decoding failed.
    `odd_cells` has the column index (`place`), `kind` and `cell_text` of each date, boolean, error and null
    placeholder in `rows`.
    """

    rows: DataFrame
    files: DataFrame
    odd_cells: DataFrame

    def rows_as(self, key: str) -> DataFrame:
        """Return the sheet rows with `file_id` renamed to `key`."""
        return self.rows.withColumnRenamed("file_id", key)

    def failures(self) -> DataFrame:
        """Return the files that failed to decode, with the failure reason."""
        return self.files.filter("problem IS NOT NULL").select(
            "file_id", "file_name", "problem", "detail"
        )


def decode_sheets(files_df: DataFrame, sheet_name: str | None = None) -> Sheets:
    """Decode the named sheet of each file, defaulting to the first sheet.

    `files_df` must have `file_id`, `file_name`, `received_at` and either `content` or `path`. With `path`, tasks read
    the files directly, so the bytes never pass through Spark.
    """
    metadata_columns = ["file_id", "file_name", "received_at"]
    if "content" in files_df.columns:
        input_df, load = files_df.select(*metadata_columns, "content"), iter
    else:
        input_df, load = (
            distribute_files(files_df.select(*metadata_columns, "path")),
            read_files,
        )
    decoded_df = materialize(
        map_rows(
            input_df,
            lambda partition: _decode_partition(load(partition), sheet_name),
            _DECODED_SCHEMA,
        ),
        "sheets",
    )
    return Sheets(
        rows=decoded_df.filter("row_no IS NOT NULL").select(
            "file_id", "row_no", "cells"
        ),
        files=decoded_df.filter("row_no IS NULL").drop("row_no", "cells", "odd_cells"),
        odd_cells=decoded_df.select("file_id", "row_no", F.inline("odd_cells")),
    )


def read_legacy_sheet_rows(
    report_files_df: DataFrame, mapping_files_df: DataFrame
) -> DataFrame:
    """Read the sheet rows of .xls reports and mappings, detecting the format by file signature rather than name.

    `kind` distinguishes reports from mappings. A file that fails to decode produces one row with its `problem`.
    """

    def decode(files_df: DataFrame, kind: str, sheet_name: str | None) -> DataFrame:
        sheets = decode_sheets(
            files_df.filter(F.startswith("content", F.lit(xls.SIGNATURE))), sheet_name
        )
        combined_df = sheets.rows.unionByName(
            sheets.failures().select("file_id", "problem"), allowMissingColumns=True
        )
        return combined_df.select(F.lit(kind).alias("kind"), "*")

    reports_df, mappings_df = run_concurrently(
        report_files_df.sparkSession,
        lambda: decode(report_files_df, "report", None),
        lambda: decode(mapping_files_df, "mapping", MAPPING_SHEET),
    )
    return reports_df.union(mappings_df)


def _decode_partition(files: Iterator, sheet_name: str | None) -> Iterator[tuple]:
    for file_id, file_name, received_at, content in files:
        rows, problem, detail = [], None, None
        try:
            # Read all rows first: a file that fails partway through must not emit partial results.
            rows = list(_read_typed_rows(content, sheet_name))
        except SheetNotFoundError as error:
            problem, detail = "no_sheet", str(error)
        except MemoryError:
            raise
        except Exception as error:
            # A corrupt file can raise almost any exception in the underlying parsers.
            problem, detail = "unreadable", f"{type(error).__name__}: {error}"
        digest = None if content is None else hashlib.sha256(content).hexdigest()
        yield file_id, None, None, None, file_name, received_at, digest, problem, detail
        for row in rows:
            yield file_id, *row, None, None, None, None, None


def sheet_rows(
    content: bytes, sheet_name: str | None = None
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the non-blank rows, with None for missing cells and trailing missing cells trimmed.

    The file format is detected from the content.
    """
    return (
        (row_no, cells) for row_no, cells, _ in _read_typed_rows(content, sheet_name)
    )


def _read_typed_rows(
    content: bytes, sheet_name: str | None
) -> Iterator[tuple[int, list[str | None], list[tuple]]]:
    if not content:
        raise ValueError("the file is empty")
    if content.startswith(xls.SIGNATURE):
        rows = xls.read_cells(content, sheet_name, number_text)
    else:
        _, rows = xlsx.read_cells(content, sheet_name, number_text)
    for row_no, cells in rows:
        odd_cells = []
        for index, cell in enumerate(cells):
            if cell is not None and (cell in NA_VALUES or type(cell) is not str):
                cells[index] = (
                    None if cell in NA_VALUES or isinstance(cell, Error) else cell
                )
                if cell:
                    odd_cells.append(
                        (index, getattr(cell, "kind", "placeholder"), cell)
                    )
        while cells and cells[-1] is None:
            cells.pop()
        if cells:
            yield row_no, cells, odd_cells


def number_text(stored: str | float) -> str:
    """Format a double as its shortest round-trip decimal, without an exponent or '.0' that would corrupt a tax ID."""
    shortest = repr(float(stored))
    return (
        format(Decimal(shortest), "f")
        if "e" in shortest
        else shortest.removesuffix(".0")
    )
