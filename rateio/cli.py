"""Command-line interface."""

import argparse
import datetime
import inspect
import logging
import sys
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

import rateio
from rateio.conventions import FIRST_YEAR, LAST_YEAR
from rateio.errors import MappingError
from rateio.jobs.intake import load_lookup_from_path, read_mapping_file, triage_folder
from rateio.jobs.resume import split_in_batches
from rateio.jobs.review import review_files
from rateio.jobs.split import split_folder, split_tables
from rateio.queries.catalog import all_queries
from rateio.session import build_session
from rateio.sinks.tables import StoredTable, publish
from rateio.sources.folders import list_files
from rateio.streaming.report_files import ReportFileStream


def _bounded_int(min_value: int, max_value: int) -> Callable[[str], int]:
    def number(text: str) -> int:
        if not min_value <= int(text) <= max_value:
            raise argparse.ArgumentTypeError(f"must be from {min_value} to {max_value}")
        return int(text)

    return number


def _month(text: str) -> datetime.date:
    return datetime.date.fromisoformat(f"{text}-01")


_OPTIONS = {
    "reports": {"required": True, "help": "folder of report workbooks"},
    "mapping": {"required": True, "help": "mapping workbook, with a POSTOS sheet"},
    "tables": {"required": True, "help": "folder of input tables"},
    "output": {"required": True, "help": "folder to write to"},
    "month": {
        "type": _bounded_int(1, 12),
        "help": "benefit month (default: the one after a file was received)",
    },
    "year": {
        "type": _bounded_int(FIRST_YEAR, LAST_YEAR),
        "help": "benefit year (default: that of the default month)",
    },
    "without-unmapped": {
        "action": "store_true",
        "help": "leave records without a contract out of the archives",
    },
    "run-date": {
        "type": datetime.date.fromisoformat,
        "help": "dates the reports without an upload (default: today)",
    },
    "target-month": {
        "type": _month,
        "help": "the month to forecast, such as 2026-03 (default: next month)",
    },
    "upload-mappings": {
        "action": "store_true",
        "help": "use the mapping that each upload had, not the current one",
    },
    "waves": {
        "type": _bounded_int(1, 1000),
        "default": 10,
        "help": "how often progress is saved (default: 10)",
    },
    "stop-after": {"type": _bounded_int(1, 1000), "help": "stop after this many waves"},
    "every": {
        "type": _bounded_int(1, 86_400),
        "help": "look again after this many seconds (default: look once)",
    },
}


def main(argv: list[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(rateio.__name__).setLevel(logging.INFO)
    try:
        options.run(build_session(f"rateio {options.command}"), options)
    except (MappingError, FileNotFoundError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rateio", description=rateio.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, *options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command(
        "split-files",
        _split_files,
        "reports",
        "mapping",
        "output",
        "month",
        "year",
        "without-unmapped",
    )
    add_command(
        "split-tables", _split_tables, "tables", "output", "run-date", "upload-mappings"
    )
    add_command(
        "resume",
        _resume,
        "tables",
        "output",
        "run-date",
        "upload-mappings",
        "waves",
        "stop-after",
    )
    add_command("review", _review, "reports", "mapping", "output")
    add_command("triage", _triage, "reports", "output")
    add_command("watch", _watch, "reports", "mapping", "output", "every")
    add_command(
        "query", _query, "tables", "output", "run-date", "target-month"
    ).add_argument("name", choices=all_queries(), metavar="NAME", help="%(choices)s")
    return parser


def _split_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write one ZIP of per-contract workbooks for each report workbook in a folder."""
    include_unmapped = not options.without_unmapped
    split_folder(
        spark,
        options.reports,
        options.mapping,
        options.output,
        options.month,
        options.year,
        include_unmapped,
    )
    _show_status_counts(StoredTable(spark, f"{options.output}/status").read())


def _split_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write one ZIP of per-contract workbooks for each decoded report, with the settings of its upload."""
    split_tables(
        spark, options.tables, options.output, options.run_date, options.upload_mappings
    )
    _show_status_counts(StoredTable(spark, f"{options.output}/status").read())


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the ZIPs of the decoded reports that earlier runs on the same output have not finished."""
    progress = split_in_batches(
        spark,
        options.tables,
        options.output,
        options.run_date,
        options.waves,
        options.stop_after,
        options.upload_mappings,
    )
    _show_status_counts(progress)


def _review(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the figures, cleaned records and summaries of a folder of workbooks, without exporting anything."""
    files = list_files(spark, options.reports)
    mapping_file = read_mapping_file(spark, options.mapping)
    review_files(files, mapping_file, options.output).drop(
        "file_id", "mapping_file_id"
    ).show(truncate=40)


def _triage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sort a folder of workbooks into usable, broken and already received files."""
    _show_status_counts(triage_folder(spark, options.reports, options.output))


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn each workbook that arrives in a folder into stored records, exactly once."""
    stream = ReportFileStream(
        spark,
        options.output,
        options.reports,
        load_lookup_from_path(spark, options.mapping),
    )
    stream.poll()
    while options.every:
        time.sleep(options.every)
        stream.poll()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on a folder of input tables and store what it returns as the table `result`."""
    query = all_queries()[options.name]
    run_date = options.run_date or datetime.date.today()
    next_month = (run_date.replace(day=1) + datetime.timedelta(days=31)).replace(day=1)
    all_kwargs = {
        "output": options.output,
        "run_date": run_date,
        "target_month": options.target_month or next_month,
    }
    query_kwargs = {
        name: value
        for name, value in all_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    publish(
        query(spark, options.tables, **query_kwargs), f"{options.output}/result"
    ).show(truncate=40)


def _show_status_counts(status: DataFrame) -> None:
    status.groupBy("status").count().orderBy("status").show()
