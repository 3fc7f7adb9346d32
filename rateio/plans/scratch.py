"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rateio import storage

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path on shared storage, deleted when the enclosing `scratch_scope`, or else the application, ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def application_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path on shared storage that lasts until the application ends, regardless of scope."""
    return f"{_get_application_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, so that they do not accumulate in long-running jobs."""
    path = scratch_path(spark, "scope")
    token = _scope_folder.set(path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, folder = storage.hadoop_location(spark, path)
        file_system.delete(folder, True)


def materialize(
    df: DataFrame, name: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, using the session `spark` if given.

    This truncates the lineage in a way that survives executor loss. It also gives Spark the actual size of the result,
    so a join broadcasts it when it is under the session's broadcast threshold and shuffles it otherwise.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(storage.escape_glob(path))


def _get_application_folder(spark: SparkSession) -> str:
    root = _get_checkpoint_root(spark)
    if root not in _application_folders:
        file_system, folder = storage.hadoop_location(
            spark, f"{root}/rateio-{uuid.uuid4().hex}"
        )
        file_system.mkdirs(folder)
        file_system.deleteOnExit(folder)
        _application_folders[root] = file_system.makeQualified(folder).toString()
    return _application_folders[root]


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the system temp folder in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file:{tempfile.gettempdir()}"
