"""Apply Python generators to DataFrame partitions. All file processing outside the JVM goes through this module."""

import io
import threading
import uuid
import zipfile
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rateio import storage
from rateio.plans.scratch import application_scratch_path

_BATCH_ROWS = 10_000
_BATCH_BYTES = 32 << 20
_PACKAGE = __name__.partition(".")[0]

_shipped_packages: set[tuple[str, str]] = set()
_shipping_lock = threading.Lock()


def map_rows(
    df: DataFrame, func: Callable[[Iterator], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `func`, which takes named tuples and yields tuples matching `schema`.

    Rows are transferred to and from Python in Arrow batches, so a task holds at most one batch plus what `func` retains.
    """
    column_names = df.columns

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
        row_type = namedtuple("Row", column_names)
        return func(
            row
            for batch in batches
            for row in map(row_type, *map(_to_python_values, batch.columns))
        )

    return map_batches(df, process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like `map_rows`, but pass the Arrow batches directly to `func`."""
    ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _batch_rows(func(batches)):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def _to_python_values(column: pa.Array) -> Iterable:
    """Convert an Arrow column to Python values. NumPy is much faster, but would cast integers with nulls to floats.

    Binary file contents are copied out of the batch one value at a time.
    """
    if pa.types.is_binary(column.type):
        return (content.as_py() for content in column)
    is_numpy_safe = pa.types.is_string(column.type) or (
        pa.types.is_integer(column.type) and not column.null_count
    )
    return (
        column.to_numpy(zero_copy_only=False).tolist()
        if is_numpy_safe
        else column.to_pylist()
    )


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Batch rows by count, and also by byte size when their last field is binary file content."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[-1]) if isinstance(row[-1], bytes) else 0
        if len(batch) == _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def ship_package(spark: SparkSession, package: str = _PACKAGE) -> None:
    """Make a Python package importable on the executors, once per application."""
    sc = spark.sparkContext
    with _shipping_lock:
        if (sc.applicationId, package) in _shipped_packages:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(resources.files(package), package):
                archive.writestr(name, source)
        folder = application_scratch_path(spark, "code")
        sc.addPyFile(
            storage.write_file(
                folder, f"{package}-{uuid.uuid4().hex}.zip", buffer.getvalue()
            )
        )
        _shipped_packages.add((sc.applicationId, package))


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
