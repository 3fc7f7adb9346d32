"""Determine the workbooks, file names and sheet lines for each report's export archive."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateio.conventions import (
    ARCHIVE_NAME,
    ENTRY_NAME,
    EXPORT_HEADERS,
    MAX_FILE_NAME_BYTES,
    NUMBERED_ENTRY_NAME,
    NUMBERED_FILE_NAME,
    MAX_SHEET_TITLE_LENGTH,
    TOTAL_LABEL,
    UNMAPPED,
)
from rateio.functions.months import month_after, month_label
from rateio.functions.text import safe_name
from rateio.plans.partitioning import skew_join

WORKBOOK_KEY = ["report_id", "contract"]
# Sort columns used to assign line numbers within a workbook.
LINE_ORDER = ["part", "row_no"]

_MONTH_PREFIX = ENTRY_NAME.split("%s")[1]


def with_export_settings(
    contracts: DataFrame, settings: DataFrame, run_date: datetime.date
) -> DataFrame:
    """Add each report's `benefit_month` and `include_unmapped`.

    A report without settings defaults to the month after `run_date` and includes its unmapped records.
    """
    report_settings = settings.select("report_id", "benefit_month", "include_unmapped")
    return skew_join(contracts, report_settings, ["report_id"], "left").withColumns(
        {
            "benefit_month": F.ifnull("benefit_month", month_after(F.lit(run_date))),
            "include_unmapped": F.expr("include_unmapped IS NOT FALSE"),
        }
    )


def with_export_names(contracts: DataFrame) -> DataFrame:
    """Add the archive, entry and sheet names for each `report_id`, `contract` and `benefit_month`.

    'A/B' and 'a:b' would map to the same file on Windows. Later duplicates get a number after the month. Plain names
    never have a suffix there, so a numbered name cannot collide with another contract's.
    """
    numbered_name = F.format_string(
        NUMBERED_ENTRY_NAME, "safe_name", "month_label", "clash_no"
    )
    archive_entries = contracts.withColumn(
        "archive_name", F.format_string(ARCHIVE_NAME, month_label("benefit_month"))
    )
    return (
        _with_sanitized_names(archive_entries, within="report_id", order="contract")
        .withColumn(
            "entry_name",
            F.when(F.expr("clash_no > 1"), numbered_name).otherwise(
                F.col("plain_name")
            ),
        )
        .drop("safe_name", "month_label")
    )


def with_monthly_export_names(parts: DataFrame) -> DataFrame:
    """Add a `sheet_title` and a month-suffixed `file_name` for each `benefit_month`, `contract` and `part_no`.

    Colliding names get a number preceded by two spaces, a sequence that never occurs in a sanitized name.
    """
    numbered_name = F.format_string(
        NUMBERED_FILE_NAME, "safe_name", "clash_no", "month_label"
    )
    named_parts = _with_sanitized_names(
        parts, within="benefit_month", order="contract, part_no"
    ).withColumn(
        "file_name",
        F.when(F.expr("clash_no > 1"), numbered_name).otherwise(F.col("plain_name")),
    )
    return named_parts.select(
        *parts.columns, "sheet_title", safe_file_name("file_name").alias("file_name")
    )


def safe_file_name(column: str) -> Column:
    """Replace a workbook name that is too long or contains NUL with its prefix, a hash of the name, and its month."""
    stem, suffix = (F.substring_index(column, _MONTH_PREFIX, side) for side in (1, -1))
    prefix = F.translate(F.left(stem, F.lit(48)), "\0", "_")
    digest = F.left(F.sha2(column, 256), F.lit(16))
    is_invalid = (F.octet_length(column) > MAX_FILE_NAME_BYTES) | F.contains(
        column, F.lit("\0")
    )
    return F.when(
        is_invalid, F.concat(prefix, F.lit("~"), digest, F.lit(_MONTH_PREFIX), suffix)
    ).otherwise(F.col(column))


def _with_sanitized_names(contracts: DataFrame, within: str, order: str) -> DataFrame:
    """Add `plain_name`, `sheet_title` and `clash_no`, which numbers case-insensitive name collisions."""
    title = F.regexp_replace(
        F.substring("safe_name", 1, MAX_SHEET_TITLE_LENGTH), r"[\[\]]|\A'|'\z", "_"
    )
    collision_no = F.expr(
        f"row_number() OVER (PARTITION BY {within}, lower(plain_name) ORDER BY {order})"
    )
    return (
        contracts.withColumns(
            {
                "safe_name": safe_name("contract"),
                "month_label": month_label("benefit_month"),
            }
        )
        .withColumns(
            {
                "plain_name": F.format_string(ENTRY_NAME, "safe_name", "month_label"),
                "sheet_title": title,
            }
        )
        .withColumn("clash_no", collision_no)
    )


def filter_exportable_contracts(
    contracts: DataFrame, report_status: DataFrame
) -> DataFrame:
    """Keep contracts from reports with status 'ok', excluding the unmapped contract unless `include_unmapped` is set."""
    included_contracts = contracts.filter(
        f"include_unmapped OR contract != '{UNMAPPED}'"
    )
    return skew_join(
        included_contracts,
        report_status.filter("status = 'ok'"),
        ["report_id"],
        "left_semi",
    )


def sheet_lines(
    assigned_records: DataFrame,
    workbooks: DataFrame,
    key_columns: list[str] = WORKBOOK_KEY,
    names: Sequence[str] = (),
    order: Sequence[str] = LINE_ORDER,
) -> DataFrame:
    """Build the header, record and total lines for each of `workbooks`, numbered from 0.

    Each line has `texts` followed by `amount`. The sheet title and the `names` columns are set only on the header line.
    `assigned_records` must contain exactly the records of these workbooks. `order` is `part` followed by the sort
    columns for the records, and defaults to source order.
    """

    def texts_sql(name: str, tax_id: str, post: str) -> str:
        # The unmapped sheet also lists the posts, since those need to be added to the mapping.
        return f"IF(upper(contract) = '{UNMAPPED}', array({name}, {tax_id}, {post}), array({name}, {tax_id}))"

    name, tax_id, post, amount = (f"'{title}'" for title in EXPORT_HEADERS.values())
    titles_sql = texts_sql(name, tax_id, post)
    headers = workbooks.selectExpr(
        *key_columns,
        "0 AS part",
        f"array_append({titles_sql}, {amount}) AS texts",
        *names,
        "sheet_title",
    )
    records = assigned_records.selectExpr(
        *key_columns,
        "1 AS part",
        f"{texts_sql('name', 'tax_id', 'post')} AS texts",
        "amount",
        *order[1:],
    )
    totals = workbooks.selectExpr(
        *key_columns,
        "2 AS part",
        f"array_append(array_repeat('', size({titles_sql}) - 1), '{TOTAL_LABEL}') AS texts",
        "total_amount AS amount",
    )
    lines = headers.unionByName(records, allowMissingColumns=True).unionByName(
        totals, allowMissingColumns=True
    )
    # Partitioning the window by workbook is safe because each is bounded by the worksheet row limit.
    line_no_sql = f"row_number() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY {', '.join(order)}) - 1L AS line_no"
    return lines.selectExpr("*", line_no_sql, "part = 1 AS is_record")
