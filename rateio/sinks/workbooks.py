"""Single-sheet workbook output. Spark builds the row markup; Python only streams it into the package."""

import functools
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateio import storage
from rateio.functions.money import TOTAL
from rateio.operators.exports import WORKBOOK_KEY
from rateio.plans.partitioning import repartition_for_fan_out
from rateio.plans.tasks import map_batches, map_rows
from rateio.sinks import xlsx
from rateio.sources.xlsx import Rows

# Column widths in characters, keyed by column count.
_COLUMN_WIDTHS = {3: (44, 15, 18), 4: (44, 15, 44, 18)}
_LINE_COLUMNS = ["line_no", "is_record", "texts", "amount", "sheet_title"]


def render_workbooks(
    lines_df: DataFrame,
    key: list[str] = WORKBOOK_KEY,
    order: Sequence[str] = ("line_no",),
) -> DataFrame:
    """Render sheet lines into one row per `key`, with the header line's metadata and the workbook `content`.

    A workbook is the largest unit of work in a task, and is bounded by the worksheet row limit. `order` must give the
    same ordering as `line_no`. Pass the columns that the lines were numbered by to avoid a second sort.
    """
    metadata_df = lines_df.select(
        *key, *lines_df.drop(*key, *order, *_LINE_COLUMNS).columns
    )
    markup_df = (
        xlsx.with_markup(
            lines_df.repartition(*key).sortWithinPartitions(*key, *order),
            max_texts=max(_COLUMN_WIDTHS),
        )
        .withColumn("sheet_title", xlsx.escape_xml(F.col("sheet_title")))
        .selectExpr(
            *metadata_df.columns,
            "sheet_title",
            "size(texts) AS n_texts",
            "line_no = 0 AS is_header",
            "markup",
        )
    )
    return map_batches(
        markup_df, _render_partition, f"{metadata_df.schema.toDDL()}, content BINARY"
    )


def _render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for (*metadata, title, n_texts), chunks in groupby(
        _concat_line_markup(batches), itemgetter(0)
    ):
        yield *metadata, xlsx.build_workbook(
            title, _COLUMN_WIDTHS[n_texts], map(itemgetter(1), chunks)
        )


def _concat_line_markup(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, bytes]]:
    """Yield the header line's values and the concatenated line markup for each workbook in each batch."""
    headers = [None]
    for batch in batches:
        header_indices = pc.indices_nonzero(batch["is_header"])
        header_batch = batch.drop_columns(["is_header", "markup"]).take(header_indices)
        # Lines before the first header belong to the last workbook of the previous batch.
        headers = [
            headers[-1],
            *zip(*(column.to_pylist() for column in header_batch.columns)),
        ]
        sheets = pa.ListArray.from_arrays(
            [0, *header_indices.to_pylist(), len(batch)],
            batch["markup"].cast(pa.binary()),
        )
        yield from filter(
            itemgetter(1), zip(headers, pc.binary_join(sheets, b"").to_pylist())
        )


def write_workbooks(workbooks: DataFrame, folder: str, name: Column) -> DataFrame:
    """Write each workbook to `folder/name` and return the rows with `content` replaced by `path`.

    The write is lazy: files are created only when the returned DataFrame is evaluated.
    """
    metadata_df = workbooks.drop("content")
    write = functools.partial(
        _write_partition, storage.qualify_path(workbooks.sparkSession, folder)
    )
    files_df = workbooks.select(*metadata_df.columns, name.alias("path"), "content")
    return map_rows(files_df, write, f"{metadata_df.schema.toDDL()}, path STRING")


def _write_partition(folder: str, workbooks: Iterator) -> Iterator[tuple]:
    return (
        (*metadata, storage.write_file(folder, name, content))
        for *metadata, name, content in workbooks
    )


def read_workbooks(written: DataFrame) -> DataFrame:
    """Read back every sheet row, by report and contract, from the files listed by `write_workbooks`."""
    schema = "report_id BIGINT, contract STRING, line_no BIGINT, sheet_title STRING, texts ARRAY<STRING>, amount STRING"
    return map_rows(
        repartition_for_fan_out(written, "path"), _read_partition, schema
    ).withColumn("amount", F.col("amount").cast(TOTAL))


def _read_partition(written: Iterator) -> Iterator[tuple]:
    for workbook in written:
        title, rows = _read_workbook_file(workbook.path)
        for line_no, (*texts, amount) in rows:
            yield workbook.report_id, workbook.contract, line_no, title, [
                t or "" for t in texts
            ], (amount if line_no else None)


def summarise_workbooks(written: DataFrame) -> DataFrame:
    """Replace each `path` with that file's `n_records`, `first_tax_id`, `last_tax_id` and `total_amount`."""
    metadata_df = written.drop("path")
    schema = f"{metadata_df.schema.toDDL()}, n_records BIGINT, first_tax_id STRING, last_tax_id STRING, total_amount STRING"
    summaries_df = map_rows(
        repartition_for_fan_out(written.select(*metadata_df.columns, "path"), "path"),
        _summarise_partition,
        schema,
    )
    return summaries_df.withColumn("total_amount", F.col("total_amount").cast(TOTAL))


def _summarise_partition(written: Iterator) -> Iterator[tuple]:
    for *metadata, path in written:
        _, rows = _read_workbook_file(path)
        _, first_record = next(rows), next(rows)
        (n_records, last_record_cells), (_, total_cells) = deque(
            chain([first_record], rows), maxlen=2
        )
        yield *metadata, n_records, first_record[1][1] or "", last_record_cells[
            1
        ] or "", total_cells[-1]


def _read_workbook_file(path: str) -> tuple[str, Rows]:
    with storage.open_file(path) as stream:
        return xlsx.read_sheet(stream.read())
