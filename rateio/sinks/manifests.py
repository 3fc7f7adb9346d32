"""Keep an output folder in sync with its manifest so that stale files are not delivered."""

import functools
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio import storage
from rateio.plans.partitioning import repartition_for_fan_out
from rateio.plans.scratch import materialize
from rateio.plans.tasks import map_rows
from rateio.sinks.tables import StoredTable


def publish_manifest(manifest: DataFrame, path: str, folder: str) -> DataFrame:
    """Evaluate `manifest`, which writes files to `folder` and yields each file's `path`, and store it as a table.

    Files listed only in the previous manifest are moved out first, so an interrupted run is safe to retry.
    """
    table = StoredTable(manifest.sparkSession, path)
    if table.exists():
        manifest = materialize(manifest, "manifest")
        move_superseded_files(table.read(), manifest, folder)
    table.replace(manifest)
    return table.read()


def move_superseded_files(previous: DataFrame, current: DataFrame, folder: str) -> None:
    """Move files listed in `previous` but not `current` from `folder` to `<folder>_superseded` on the executors.

    They may already have been delivered, so they are retained for auditing. Paths outside `folder` are ignored.
    """
    folder = storage.qualify_path(previous.sparkSession, folder)
    stale_files = (
        previous.select("path")
        .subtract(current.select("path"))
        .filter(F.col("path").startswith(f"{folder}/"))
    )
    move_files = functools.partial(
        _move_files, folder, f"{folder}_superseded/{uuid.uuid4().hex[:12]}"
    )
    map_rows(
        repartition_for_fan_out(stale_files, "path"), move_files, "path STRING"
    ).write.format("noop").mode("append").save()


def _move_files(folder: str, keep_in: str, files: Iterator) -> Iterator[tuple]:
    for file in files:
        if storage.exists(file.path):
            storage.move_file(file.path, keep_in + file.path.removeprefix(folder))
            yield file
