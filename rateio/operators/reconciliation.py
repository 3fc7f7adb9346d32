"""Reconcile the cleaned records against the rows that cleaning drops: totals, section titles and footers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.functions.money import TOTAL, money_sum, parse_amount
from rateio.functions.text import label_value, text_key
from rateio.operators.mapping import look_up_contracts
from rateio.operators.outline import BLOCK_KEY, is_grand_total
from rateio.operators.reports import RECORD_COLUMNS, clean_cells
from rateio.plans.ordering import with_previous_value
from rateio.plans.partitioning import skew_join
from rateio.plans.scratch import materialize

_DIFFERENCE_EXPR = f"CAST(printed_amount - computed_amount AS {TOTAL}) AS difference"
_IS_BALANCED_EXPR = "abs(difference) < 0.005"


def reconcile_subtotals(classified_rows: DataFrame) -> DataFrame:
    """Compare each printed subtotal with the sum of the records since the previous separator, subtotal or header."""
    rows = (
        classified_rows.filter("kind IN ('record', 'separator', 'subtotal')")
        .withColumn("amount", parse_amount("amount_cell"))
        .selectExpr(
            *BLOCK_KEY,
            "row_no",
            "kind",
            "amount",
            "IF(kind = 'record', NULL, row_no) AS boundary",
        )
    )
    return (
        _with_previous_row_value(rows, "boundary", "opened_at")
        .groupBy("report_id", "opened_at")
        .agg(
            F.expr("max(IF(kind = 'subtotal', row_no, NULL)) AS row_no"),
            F.expr("max(IF(kind = 'subtotal', amount, NULL)) AS printed_amount"),
            F.expr("count_if(kind = 'record') AS n_records"),
            money_sum("IF(kind = 'record', amount, NULL)", "computed_amount"),
        )
        .filter("row_no IS NOT NULL")
        .selectExpr(
            "* EXCEPT (opened_at)",
            _DIFFERENCE_EXPR,
            f"{_IS_BALANCED_EXPR} AS is_balanced",
        )
    )


def reconcile_grand_totals(classified_rows: DataFrame) -> DataFrame:
    """Compare each accepted report's first printed grand total with the sums of its records and of its subtotals."""
    verdict_sql = f"CASE WHEN difference IS NULL THEN 'no_total' WHEN {_IS_BALANCED_EXPR} THEN 'balanced' ELSE 'differs' END"
    return (
        classified_rows.filter("is_accepted")
        .withColumns(
            {
                "amount": parse_amount("amount_cell"),
                "is_total": F.expr("row_no >= cutoff_row")
                & is_grand_total("batch_cell"),
            }
        )
        .groupBy("report_id")
        .agg(
            F.expr("min_by(amount, row_no) FILTER (WHERE is_total) AS printed_amount"),
            money_sum("IF(kind = 'record', amount, NULL)", "computed_amount"),
            money_sum("IF(kind = 'subtotal', amount, NULL)", "subtotal_amount"),
        )
        .selectExpr("*", _DIFFERENCE_EXPR, f"{verdict_sql} AS verdict")
    )


def find_section_mismatches(classified_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the records whose post differs from their section's post, with the contracts of both."""
    section_title = F.struct(
        F.col("row_no").alias("section_row"),
        label_value("name_cell").alias("section_post"),
    )
    rows = clean_cells(
        classified_rows.filter("kind IN ('record', 'separator')")
    ).select(
        *BLOCK_KEY,
        "row_no",
        "post",
        "amount",
        F.when(F.expr("kind = 'separator'"), section_title).alias("title"),
    )
    mismatches = (
        _with_previous_row_value(rows, "title", "section")
        .filter("title IS NULL AND post != section.section_post")
        .withColumns(
            {
                "post_key": text_key("post"),
                "section_key": text_key("section.section_post"),
            }
        )
        .filter("post_key != section_key")
    )
    assigned = look_up_contracts(
        look_up_contracts(mismatches, lookup), lookup, "section_key", "section_contract"
    )
    return assigned.select(
        "report_id",
        "row_no",
        "post",
        "amount",
        "contract",
        "section.*",
        "section_contract",
    )


def find_payments_after_footer(classified_rows: DataFrame) -> DataFrame:
    """Return the rows at or after the footer cutoff that look like payments, with the cutoff row's number and text."""
    footer_rows = materialize(
        clean_cells(classified_rows.filter("is_accepted AND row_no >= cutoff_row"))
        .selectExpr(
            *RECORD_COLUMNS,
            "cutoff_row",
            "IF(row_no = cutoff_row, coalesce(get(cells, 0), ''), NULL) AS cutoff_text",
            "tax_id != '' AND amount_cell != '' AS is_payment",
        )
        .filter("is_payment OR row_no = cutoff_row"),
        "footers",
    )
    cutoffs = footer_rows.filter("row_no = cutoff_row").select(
        "report_id", "cutoff_text"
    )
    return skew_join(
        footer_rows.filter("is_payment").drop("cutoff_text", "is_payment"),
        cutoffs,
        ["report_id"],
    )


def _with_previous_row_value(
    df: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    return with_previous_value(
        materialize(df, "body"),
        value_col,
        output_col,
        keys=["report_id"],
        piece="block",
        order=["row_no"],
    )
