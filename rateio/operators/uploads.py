"""Derive benefit months from the upload log and analyze each branch's upload history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.conventions import FIELDS
from rateio.functions.money import money_sum
from rateio.functions.months import (
    benefit_month,
    is_valid_month,
    is_valid_year,
    month_after,
    month_label,
    month_name,
)
from rateio.operators.outline import POSITION_COLUMNS
from rateio.plans.ordering import with_previous_value
from rateio.plans.partitioning import skew_join

BRANCH_MONTH_KEY = ["branch_id", "benefit_month"]


def with_benefit_month(upload_log: DataFrame) -> DataFrame:
    """Add `benefit_month` to the upload log. Supports both batch and streaming DataFrames."""
    return upload_log.withColumn(
        "benefit_month",
        benefit_month("uploaded_at", F.col("ref_month"), F.col("ref_year")),
    )


def deduplicate_uploads(upload_log: DataFrame) -> DataFrame:
    """Return one row per upload, with its `benefit_month`. Log rows that share a `report_id` are duplicates."""
    return with_benefit_month(
        upload_log.drop("file_name").dropDuplicates(["report_id"])
    )


def filter_uploads_with_records(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Return the uploads whose report appears in `records`, which may hold individual records or their totals."""
    return uploads.join(
        records.select("report_id").distinct(), "report_id", "left_semi"
    )


def describe_months(uploads: DataFrame) -> DataFrame:
    """Return each upload's benefit month and labels, with flags for the default month and for invalid settings."""
    has_valid_settings = is_valid_month(F.col("ref_month")) & is_valid_year(
        F.col("ref_year")
    )
    return uploads.select(
        "report_id",
        "benefit_month",
        month_label("benefit_month").alias("month_label"),
        month_name("benefit_month").alias("month_name"),
        (F.col("benefit_month") == month_after("uploaded_at")).alias("is_default"),
        has_valid_settings.eqNullSafe(False).alias("has_bad_setting"),
    )


def check_periods(metadata: DataFrame, uploads: DataFrame) -> DataFrame:
    """Compare the period printed on each report with the benefit month of its upload."""

    def parse_date_sql(index: int) -> str:
        return f"try_cast(array_join(reverse(split(get(dates, {index}), '/')), '-') AS DATE)"

    return (
        metadata.join(uploads, "report_id")
        .withColumn(
            "dates",
            F.expr("regexp_extract_all(period_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}', 0)"),
        )
        .selectExpr(
            "*",
            f"{parse_date_sql(0)} AS first_date",
            f"{parse_date_sql(1)} AS second_date",
        )
        .selectExpr(
            "report_id",
            "benefit_month",
            "IF(year(first_date) > 0, first_date, NULL) AS period_start",
            "IF(year(second_date) > 0, second_date, NULL) AS period_end",
            """CASE WHEN period_start IS NULL THEN 'unknown'
                    WHEN trunc(period_start, 'month') = benefit_month THEN 'match'
                    ELSE 'mismatch' END AS verdict""",
            "IF(period_start IS NULL, NULL, greatest(datediff(uploaded_at, period_start), 0)) AS days_late",
        )
    )


def find_missing_months(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Find the months with no uploaded records, from each branch's first benefit month through its last."""
    monthly_coverage = (
        uploads.join(
            records.selectExpr("report_id", "true AS has_records").distinct(),
            "report_id",
            "left",
        )
        .groupBy(*BRANCH_MONTH_KEY)
        .agg(
            F.expr("count(*) AS n_uploads"),
            F.expr("count(has_records) > 0 AS is_covered"),
        )
    )
    branch_window = "OVER (PARTITION BY branch_id ORDER BY benefit_month)"
    return (
        monthly_coverage.selectExpr(
            "*",
            f"max(IF(is_covered, benefit_month, NULL)) {branch_window} AS last_covered_month",
            f"coalesce(add_months(lead(benefit_month) {branch_window}, -1), benefit_month) AS silent_until",
        )
        .selectExpr(
            "*",
            "posexplode(sequence(benefit_month, silent_until, INTERVAL 1 MONTH)) AS (n_later, month)",
        )
        .filter("n_later > 0 OR NOT is_covered")
        .selectExpr(
            "branch_id",
            "month AS benefit_month",
            "IF(n_later = 0, n_uploads, 0) AS n_uploads",
            "last_covered_month",
        )
    )


def layout_changes(layouts: DataFrame, uploads: DataFrame) -> DataFrame:
    """Find the uploads whose column positions differ from the same branch's previous upload."""
    upload_layouts = uploads.join(layouts, "report_id").withColumn(
        "layout", F.struct("report_id", "is_accepted", *POSITION_COLUMNS)
    )
    changed_fields_sql = ", ".join(
        f"IF({field}_idx <=> previous.{field}_idx, NULL, '{field}')" for field in FIELDS
    )
    return (
        _with_previous_upload(upload_layouts, "layout", ["branch_id"])
        .selectExpr(
            "report_id",
            "branch_id",
            "previous.report_id AS previous_report_id",
            f"array_compact(array({changed_fields_sql})) AS changed_fields",
            "previous.is_accepted AS was_accepted",
            "is_accepted",
        )
        .filter("size(changed_fields) > 0")
    )


def resubmission_changes(records: DataFrame, uploads: DataFrame) -> DataFrame:
    """Diff each resubmitted report against the one it replaces, by tax ID. Scans `records` twice."""
    report_versions = _with_previous_upload(
        filter_uploads_with_records(uploads, records), "report_id", BRANCH_MONTH_KEY
    ).selectExpr(
        "report_id AS later",
        "previous",
        "stack(2, previous, false, report_id, true) AS (report_id, is_new)",
    )
    return (
        skew_join(records, report_versions, ["report_id"])
        .groupBy("later", "previous", "tax_id")
        .agg(
            F.expr("count_if(NOT is_new) AS old_records"),
            F.expr("count_if(is_new) AS new_records"),
            money_sum("IF(is_new, 0, amount)", "old_amount"),
            money_sum("IF(is_new, amount, 0)", "new_amount"),
        )
        .filter("old_records != new_records OR old_amount != new_amount")
        .selectExpr(
            "later AS report_id",
            "tax_id",
            "previous AS previous_report_id",
            """CASE WHEN old_records = 0 THEN 'added'
                    WHEN new_records = 0 THEN 'removed'
                    ELSE 'changed' END AS change_kind""",
            "old_records",
            "new_records",
            "old_amount",
            "new_amount",
        )
    )


def _with_previous_upload(
    uploads: DataFrame, value_col: str, keys: list[str]
) -> DataFrame:
    """Add `previous`, the `value_col` of the preceding upload in the group, and drop uploads that have none."""
    lagged = with_previous_value(
        uploads, value_col, "previous", keys=keys, order=["uploaded_at", "report_id"]
    )
    return lagged.filter("previous IS NOT NULL")
