"""Run the archive job in checkpointed batches (waves), so an interrupted run can resume instead of restarting."""

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateio.functions.money import combined_totals
from rateio.jobs.inputs import Inputs
from rateio.jobs.split import Export
from rateio.plans.concurrency import run_concurrently
from rateio.plans.ordering import with_running_total
from rateio.plans.partitioning import skew_join
from rateio.plans.scratch import materialize, scratch_path, scratch_scope
from rateio.sinks.archives import find_corrupt_archives, read_archives
from rateio.sinks.manifests import move_superseded_files
from rateio.sinks.tables import StoredTable, publish

_PROGRESS_SCHEMA = (
    "report_id BIGINT, status STRING, n_entries BIGINT, n_records BIGINT, total_amount DECIMAL(34, 6), run_no INT,"
    " path STRING, archive_bytes BIGINT"
)


def split_in_batches(
    spark: SparkSession,
    data_dir: str,
    output: str,
    run_date: datetime.date | None = None,
    waves: int = 10,
    stop_after: int | None = None,
    upload_mappings: bool = False,
) -> DataFrame:
    """Write the archives not yet recorded in `output/progress`, and return the progress table.

    Pending reports are parsed once and their records partitioned by batch, so increasing `waves` (the batch count)
    adds no scans. A batch is checkpointed only after its archives are written and read back, so an interruption loses
    at most one batch. A checkpointed archive is rewritten only if it is missing or truncated. `stop_after` limits the
    number of batches in this run, to fit a time window. See `split_tables` for `run_date` and `upload_mappings`.
    """
    if waves < 1:
        raise ValueError(f"There must be at least one wave, not {waves}.")
    inputs = Inputs(spark, data_dir)
    progress = StoredTable(
        spark, f"{output}/progress", key=["report_id"], schema=_PROGRESS_SCHEMA
    )
    run_no = progress.progress().get("run_no", 0) + 1
    (pending, n_batches), lookup = run_concurrently(
        spark,
        lambda: _get_pending_reports(
            inputs, progress.read(), waves, stop_after or waves
        ),
        lambda: None if upload_mappings else inputs.lookup,
    )
    if not n_batches:
        return progress.read()
    reports = inputs.reports.between(
        *pending.agg(F.min("report_id"), F.max("report_id")).first()
    )

    for batch_id, batch_records in enumerate(
        _materialize_batches(reports.only(pending).records(), pending, n_batches)
    ):
        with scratch_scope(spark):
            report_ids = pending.filter(F.col("wave") == batch_id).drop("wave")
            layout_results = reports.only(report_ids).verdicts()
            uploads = inputs.uploads.join(report_ids, "report_id", "left_semi")
            if upload_mappings:
                export = Export.plan_by_upload(
                    batch_records, layout_results, inputs.mappings, uploads
                )
            else:
                export = Export.plan(
                    batch_records, layout_results, lookup, uploads, run_date
                )
            export = replace(export, status=materialize(export.status, "status"))
            manifest = materialize(export.archives(output), "manifest")
            if run_no > 1:
                move_superseded_files(
                    progress.read().join(report_ids, "report_id", "left_semi"),
                    manifest,
                    f"{output}/archives",
                )
            progress.upsert(
                _build_progress_rows(export.status, manifest, run_no),
                progress={"run_no": run_no},
            )
    return progress.read()


def _get_pending_reports(
    inputs: Inputs, completed: DataFrame, waves: int, stop_after: int
) -> tuple[DataFrame, int]:
    """Return this run's reports, assigned to equal-sized batches (`wave`) in id order, and the batch count."""
    expected = (
        inputs.reports.layouts()
        .select("report_id")
        .union(inputs.uploads.select("report_id"))
        .distinct()
    )
    unprocessed = expected.join(completed, "report_id", "left_anti")
    pending = materialize(
        unprocessed.union(find_corrupt_archives(completed)), "pending"
    )
    waves = min(waves, pending.count())
    if waves <= 1:
        return pending.withColumn("wave", F.lit(0)), min(waves, stop_after)
    numbered = with_running_total(
        pending, F.lit(1), "place", keys=[], order=["report_id"]
    )
    batched = numbered.selectExpr(
        "report_id", f"(place - 1) * {waves} DIV group_total AS wave"
    )
    return materialize(batched.filter(F.col("wave") < stop_after), "waves"), min(
        waves, stop_after
    )


def _materialize_batches(
    records: DataFrame, pending: DataFrame, n_batches: int
) -> list[DataFrame]:
    """Materialize the records in one pass and return a DataFrame per batch. A single batch skips the join and sort."""
    if n_batches == 1:
        return [materialize(records, "records")]
    path = scratch_path(records.sparkSession, "records")
    partitioned = publish(
        skew_join(records, pending, ["report_id"]), path, partition_by="wave"
    )
    return [
        partitioned.filter(F.col("wave") == batch_id).drop("wave")
        for batch_id in range(n_batches)
    ]


def _build_progress_rows(
    status: DataFrame, manifest: DataFrame, run_no: int
) -> DataFrame:
    totals = (
        read_archives(manifest)
        .groupBy("report_id")
        .agg(F.expr("count(*) AS n_entries"), *combined_totals())
    )
    return (
        status.select("report_id", "status")
        .join(totals, "report_id", "left")
        .join(manifest.filter("entry_no = 1"), "report_id", "left")
        .selectExpr(
            "report_id",
            "status",
            *(
                f"coalesce({metric}, 0) AS {metric}"
                for metric in ("n_entries", "n_records", "total_amount")
            ),
            f"{run_no} AS run_no",
            "path",
            "archive_bytes",
        )
    )
