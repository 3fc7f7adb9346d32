"""Backfill a streaming job by replaying a stored table in several deliveries, in arbitrary order.

Delivered data is persisted in the job's output, so rerunning a backfill resumes with the remaining data.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateio import storage
from rateio.sources.folders import unpack_files
from rateio.streaming.job import StreamingJob
from rateio.streaming.report_files import ReportFileStream

NUM_DELIVERIES = 3


def replay_rows(
    job: StreamingJob,
    df: DataFrame,
    key_columns: list[Column | str],
    n_deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Hash-partition `df` into deliveries by `key_columns`, stream them through `job`, and return its result.

    The job stops between deliveries and resumes from its checkpoint.
    """
    spark = df.sparkSession
    run_id = uuid.uuid4().hex[:12]
    inbox, staging = (
        storage.qualify_path(spark, f"{job.output}/{name}")
        for name in ("inbox", f"staging/{run_id}")
    )
    is_resuming = bool(storage.list_folder(inbox))
    storage.make_folder(inbox)
    stream = spark.readStream.schema(df.schema).parquet(
        storage.escape_glob(inbox), recursiveFileLookup=True
    )
    if is_resuming:
        job.catch_up(stream)
        df = df.exceptAll(
            spark.read.schema(df.schema).parquet(
                storage.escape_glob(inbox), recursiveFileLookup=True
            )
        )

    df.withColumn(
        "delivery", _assign_delivery(key_columns, n_deliveries)
    ).write.parquet(staging, partitionBy="delivery")
    for delivery_id in range(n_deliveries):
        if storage.exists(f"{staging}/delivery={delivery_id}"):
            storage.move_folder(
                spark,
                f"{staging}/delivery={delivery_id}",
                f"{inbox}/{run_id}-{delivery_id}",
            )
            job.catch_up(stream)
    return job.result()


def replay_files(
    job: ReportFileStream, files: DataFrame, n_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Unpack `files` into the job's input folder and process them one delivery at a time, then return the result."""
    for delivery_id in range(n_deliveries):
        job.take(
            unpack_files(
                files.filter(
                    _assign_delivery(["file_id"], n_deliveries) == delivery_id
                ),
                job.folder,
            )
        )
    return job.result()


def _assign_delivery(key_columns: list[Column | str], n_deliveries: int) -> Column:
    return F.pmod(F.xxhash64(*key_columns), F.lit(n_deliveries))
