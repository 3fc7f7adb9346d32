"""Read folders of received files as DataFrames of `file_id`, `file_name`, `received_at` and `path` or `content`.

Executors list and read the files directly, which includes the empty and hidden files that Spark's built-in sources
skip. By default, `file_id` is a hash of the path and `received_at` is the modification time, regardless of the file
name. To override these defaults, pass `register`, a manifest with the ID, name and timestamp for each `path`.
"""

import functools
import posixpath
from collections import deque
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rateio import storage
from rateio.functions.text import ascii_fold
from rateio.plans.partitioning import repartition_for_fan_out
from rateio.plans.scratch import materialize
from rateio.plans.tasks import map_rows

LISTING_SCHEMA = (
    "file_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, path STRING"
)

# After listing this many entries, a task defers its remaining subfolders to other tasks.
ENTRIES_PER_TASK = 2000

_SUBFOLDERS = 64
_HINT_LENGTH = 100


def read_folder(
    spark: SparkSession, folder: str, register: DataFrame | None = None
) -> DataFrame:
    """Recursively read the `content` of every file under `folder`, which may also be a single file."""
    return with_content(list_files(spark, folder, register))


def list_files(
    spark: SparkSession, folder: str, register: DataFrame | None = None
) -> DataFrame:
    """Recursively list the `path` of every file under `folder`, which may also be a single file."""
    folder = storage.qualify_path(spark, folder)
    if not storage.exists(folder):
        raise FileNotFoundError(f"Path does not exist: {folder}")
    pending_df = spark.range(1, numPartitions=1).select(F.lit(folder).alias("path"))
    file_dfs = []
    while True:
        pending_observation = Observation()
        entries_df = map_rows(
            pending_df,
            functools.partial(_walk_folders, ENTRIES_PER_TASK),
            "path STRING, modified TIMESTAMP",
        )
        entries_df = materialize(
            entries_df.observe(
                pending_observation, F.expr("count_if(modified IS NULL) AS folders")
            ),
            "listing",
        )
        file_dfs.append(entries_df.filter("modified IS NOT NULL"))
        if not pending_observation.get["folders"]:
            return _with_file_identity(
                functools.reduce(DataFrame.union, file_dfs), register
            )
        pending_df = repartition_for_fan_out(
            entries_df.filter("modified IS NULL"), "path"
        )


def with_content(listing_df: DataFrame) -> DataFrame:
    """Read the listed files, replacing `path` with `content`."""
    files = distribute_files(listing_df)
    return map_rows(
        files, read_files, f"{files.drop('path').schema.toDDL()}, content BINARY"
    )


def distribute_files(listing_df: DataFrame) -> DataFrame:
    """Repartition the listing across the cluster, with `path` as the last column. Fails on a duplicate `file_id`."""
    return repartition_for_fan_out(listing_df, "file_id").selectExpr(
        """IF(count(*) OVER (PARTITION BY file_id) = 1, file_id,
              raise_error('The file ' || path || ' shares its id with another.')) AS file_id""",
        "* EXCEPT (file_id, path)",
        "path",
    )


def read_files(files: Iterator) -> Iterator[tuple]:
    """Replace the path in each row's last field with the file's bytes. Runs inside a task."""
    for *metadata, path in files:
        with storage.open_file(path) as stream:
            yield *metadata, stream.read()


def unpack_files(
    files: DataFrame, folder: str, subfolder: Column | None = None
) -> DataFrame:
    """Write each row of `files` as a file under `folder` and return a manifest to use as `register`. Idempotent.

    Files are named by ID plus a slug of the original name, which may itself be too long or invalid on the file system.
    """
    slug = F.right(
        F.regexp_replace(ascii_fold("file_name"), r"[^A-Za-z0-9.]+", "-"),
        F.lit(_HINT_LENGTH),
    )
    subfolder = (
        F.pmod("file_id", F.lit(_SUBFOLDERS)) if subfolder is None else subfolder
    )
    relative_path = F.concat_ws("/", subfolder, F.concat_ws("_", "file_id", slug))
    folder = storage.qualify_path(files.sparkSession, folder)
    storage.make_folder(folder)
    output_df = files.select(
        "file_id", "file_name", "received_at", relative_path.alias("name"), "content"
    )
    return materialize(
        map_rows(
            output_df, functools.partial(_write_partition, folder), LISTING_SCHEMA
        ),
        "register",
    )


def _walk_folders(budget: int, starts: Iterator) -> Iterator[tuple]:
    """Yield `(path, mtime)` for files, and `(path, None)` for subfolders still unvisited after `budget` entries."""
    for root in starts:
        if (entry := storage.get_file_info(root.path)).is_file:
            yield root.path, entry.mtime
            continue
        folders = deque([root.path])
        while folders and (budget > 0 or folders[0] == root.path):
            folder = folders.popleft()
            for entry in storage.list_folder(folder):
                budget -= 1
                if entry.is_file:
                    yield posixpath.join(folder, entry.base_name), entry.mtime
                elif storage.is_folder(entry):
                    folders.append(posixpath.join(folder, entry.base_name))
        yield from ((folder, None) for folder in folders)


def _with_file_identity(files: DataFrame, register: DataFrame | None) -> DataFrame:
    metadata_columns = {
        "file_id": F.expr("shiftrightunsigned(xxhash64(path), 1)"),
        "file_name": F.substring_index("path", "/", -1),
        "received_at": F.col("modified").cast("timestamp_ntz"),
    }
    files = files.filter(~F.col("path").rlike(storage.TEMP_FILE_PATTERN))
    if register is not None:
        files = files.join(register.select(*metadata_columns, "path"), "path", "left")
        metadata_columns = {
            name: F.ifnull(name, default) for name, default in metadata_columns.items()
        }
    return files.withColumns(metadata_columns).select(*metadata_columns, "path")


def _write_partition(folder: str, files: Iterator) -> Iterator[tuple]:
    return (
        (*metadata, storage.write_file(folder, name, content))
        for *metadata, name, content in files
    )
