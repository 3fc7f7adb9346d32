"""Infer the name, tax ID, post and amount columns from cell contents, for reports without a usable header.

Each cell is reduced to a shape: 'NOME COMPLETO' to 'A A', 'R$ 1.234,56' to 'A$ 9.999,99'. Role frequencies per shape
are learned from accepted reports. A column's score for a role is the expected number of its cells with that role.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateio.conventions import GRAND_TOTAL_MARKERS, REQUIRED_FIELDS, SUBTOTAL_MARKER
from rateio.functions.money import try_parse_amount
from rateio.functions.text import contains_any
from rateio.operators.outline import (
    BLOCK_KEY,
    has_footer_label,
    is_grand_total,
    with_block,
)
from rateio.operators.reports import Reports, extract_field_cells
from rateio.plans.partitioning import skew_join
from rateio.plans.scratch import materialize

_N_FOLDS = 5


def infer_roles(
    sheet_rows: DataFrame, layouts: DataFrame, min_full_rows: int = 0
) -> DataFrame:
    """Predict each required field's position, for reports with at least `min_full_rows` rows of four or more values.

    Predictions are out-of-fold, so a report's own header never leaks into its training data.
    """
    shapes = materialize(_count_shapes(sheet_rows), "shapes")
    role_scores = (
        skew_join(shapes, _learn(shapes, layouts), ["shape", "fold"], "left")
        .groupBy("report_id", "position")
        .agg(
            F.expr("sum(n_full_rows) AS n_full_rows"),
            *(
                F.expr(f"coalesce(sum(n_cells * {role}), 0) AS {role}")
                for role in REQUIRED_FIELDS
            ),
        )
        .groupBy("report_id")
        .agg(
            F.expr("max(n_full_rows) AS n_full_rows"),
            F.expr(
                f"collect_list(struct(position, {', '.join(REQUIRED_FIELDS)})) AS free"
            ),
        )
        .filter(f"n_full_rows >= {min_full_rows}")
    )
    return layouts.select("report_id", "is_accepted").join(
        _assign_columns(role_scores), "report_id"
    )


def evaluate_accuracy(predictions: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return one row with the held-out accuracy: the fraction of accepted reports with all four positions correct."""
    positions_sql = f"array({', '.join(f'{role}_idx' for role in REQUIRED_FIELDS)})"
    return (
        predictions.filter("is_accepted")
        .selectExpr("report_id", f"{positions_sql} AS predicted")
        .join(layouts, "report_id")
        .selectExpr(
            "count(*) AS n_reports",
            f"avg(IF(predicted = {positions_sql}, 1, 0)) AS held_out_accuracy",
        )
    )


def recover_rejected_reports(reports: Reports, predictions: DataFrame) -> Reports:
    """Rebuild the outlines of rejected reports from their predicted columns so that the standard row rules apply.

    The batch column is the remaining column with the most total labels. If no header was found, the body starts at the
    first row that looks like an employee record: at least two of the four fields, and no text in place of numbers.
    """
    rejected_outline = reports.outline.filter("NOT is_accepted").drop(
        "cutoff_row", *predictions.columns[1:]
    )
    outline = materialize(
        skew_join(rejected_outline, predictions.drop("is_accepted"), ["report_id"]),
        "outline",
    )
    rows = extract_field_cells(
        with_block(reports.sheet_rows).join(outline, BLOCK_KEY), REQUIRED_FIELDS
    )

    n_fields = sum(
        (F.col(f"{field}_cell") != "").cast("int") for field in REQUIRED_FIELDS
    )
    has_number = (
        F.col("tax_id_cell").rlike(r"\A[^\p{L}\d]*+\d\P{L}*\z")
        | try_parse_amount("amount_cell").isNotNull()
    )
    is_record = (
        (n_fields >= 2)
        & (has_number | F.expr("tax_id_cell || amount_cell = ''"))
        & ~has_footer_label()
    )
    body_starts = (
        rows.filter(is_record)
        .groupBy("report_id")
        .agg(F.expr("min(row_no) AS first_line"))
    )
    batch_columns = (
        rows.selectExpr("*", "posexplode(cells) AS (position, cell)")
        .filter(
            " AND ".join(
                f"position IS DISTINCT FROM {field}_idx" for field in REQUIRED_FIELDS
            )
        )
        .filter(contains_any("cell", SUBTOTAL_MARKER, *GRAND_TOTAL_MARKERS))
        .groupBy("report_id")
        .agg(F.mode("position", deterministic=True).alias("labelled_idx"))
    )
    completed_outline = skew_join(
        outline, body_starts.join(batch_columns, "report_id", "left"), ["report_id"]
    ).withColumns(
        {
            "header_row": F.expr("coalesce(header_row, first_line - 1)"),
            "batch_idx": F.expr("coalesce(batch_idx, labelled_idx)"),
            "is_accepted": F.lit(True),
        }
    )
    outline = materialize(
        completed_outline.drop("first_line", "labelled_idx"), "outline"
    )

    cutoffs = (
        extract_field_cells(with_block(reports.sheet_rows).join(outline, BLOCK_KEY))
        .filter(
            F.expr("row_no > header_row")
            & (has_footer_label() | is_grand_total("batch_cell"))
        )
        .groupBy("report_id")
        .agg(F.expr("min(row_no) AS cutoff_row"))
    )
    return Reports(
        reports.sheet_rows,
        materialize(skew_join(outline, cutoffs, ["report_id"], "left"), "outline"),
    )


def _cell_shape(column: str) -> Column:
    shape = F.regexp_replace(
        F.trim(column), r"[\p{Lu}\p{M}]*+\p{Ll}[\p{L}\p{M}]*+", "a"
    )
    return F.regexp_replace(
        F.regexp_replace(shape, r"[\p{L}\p{M}&&[^a]]++", "A"), r"\p{Nd}", "9"
    )


def _count_shapes(sheet_rows: DataFrame) -> DataFrame:
    """Count each shape per column, considering only rows with four or more values and at least one digit."""
    return (
        sheet_rows.selectExpr(
            "report_id",
            "cells",
            f"size(array_remove(array_compact(cells), '')) >= {len(REQUIRED_FIELDS)} AS is_full",
            "is_full AND array_join(cells, '') RLIKE '[0-9]' AS is_line",
        )
        .selectExpr(
            "report_id", "is_full", "is_line", "posexplode(cells) AS (position, cell)"
        )
        .withColumn(
            "shape",
            F.when(F.expr("is_line AND cell != ''"), _cell_shape("cell")).otherwise(""),
        )
        .groupBy("report_id", "position", "shape")
        .agg(
            F.expr("count_if(shape != '') AS n_cells"),
            F.expr("count_if(is_full) AS n_full_rows"),
        )
        .withColumn("fold", F.expr(f"pmod(xxhash64(report_id), {_N_FOLDS})"))
    )


def _learn(shapes: DataFrame, layouts: DataFrame) -> DataFrame:
    """Compute each role's frequency per thousand cells for every fold and shape, using only the other folds."""
    return (
        skew_join(
            shapes.filter("n_cells > 0"), layouts.filter("is_accepted"), ["report_id"]
        )
        .withColumn(
            "fold", F.expr(f"explode(array_remove(sequence(0L, {_N_FOLDS - 1}), fold))")
        )
        .groupBy("shape", "fold")
        .agg(
            *(
                F.expr(
                    f"1000 * sum(IF(position = {role}_idx, n_cells, 0)) DIV (sum(n_cells) + 1) AS {role}"
                )
                for role in REQUIRED_FIELDS
            )
        )
    )


def _assign_columns(role_scores: DataFrame) -> DataFrame:
    """Greedily assign each role its highest-scoring unassigned (`free`) column, most distinctive roles first."""
    for role in ("tax_id", "amount", "name", "post"):
        best_position_sql = f"array_min(transform(free, fit -> struct(-fit.{role} AS misfit, fit.position AS position))).position"
        role_scores = role_scores.withColumn(f"{role}_idx", F.expr(best_position_sql))
        role_scores = role_scores.withColumn(
            "free", F.expr(f"filter(free, fit -> fit.position != {role}_idx)")
        )
    return role_scores.select("report_id", *(f"{role}_idx" for role in REQUIRED_FIELDS))
