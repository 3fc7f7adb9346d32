"""Locate each report's header, columns and footer in a single pass over the sheet rows.

The result has one row per *block* of a report, a fixed range of row numbers. Sheet rows are joined to it on report and
block, so a report of any length is distributed across as many tasks as it has blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateio.conventions import (
    FIELDS,
    FOOTER_LABELS,
    GRAND_TOTAL_MARKERS,
    HEADER_SEARCH_ROWS,
    HEADER_ALIASES,
    REQUIRED_FIELDS,
)
from rateio.functions.text import contains_any, starts_with_any, text_key
from rateio.plans.scratch import materialize

BLOCK_ROWS = 32_768
BLOCK_KEY = ["report_id", "block"]
POSITION_COLUMNS = [f"{field}_idx" for field in FIELDS]


def with_block(df: DataFrame) -> DataFrame:
    """Add the `block` that each `row_no` falls in."""
    return df.withColumn("block", F.expr(f"row_no DIV {BLOCK_ROWS}"))


def has_footer_label() -> Column:
    """Check whether the first element of `cells` starts with a footer label."""
    return starts_with_any(F.expr("get(cells, 0)"), *FOOTER_LABELS)


def is_grand_total(cell: Column | str) -> Column:
    """Check whether a cell contains a grand total marker. The marker only counts in the batch column."""
    return contains_any(cell, *GRAND_TOTAL_MARKERS)


def materialize_outline(sheet_rows: DataFrame) -> DataFrame:
    """Materialize the report outlines so that joins have size statistics."""
    return materialize(
        build_report_outlines(find_boundary_candidates(sheet_rows)), "outline"
    )


def find_boundary_candidates(sheet_rows: DataFrame) -> DataFrame:
    """Reduce sheet rows, in one scan, to the few that could be a header or the start of a footer.

    The remaining rows of each block are aggregated into one row, so `n_rows` sums to the block's row count.

    The batch column, which holds the grand total label, is unknown until the header is resolved, so `total_cells`
    flags every matching cell. Results computed from disjoint sets of rows can be unioned.
    """
    positions_sql = ", ".join(
        f"{_field_position_sql(field)} AS {field}_idx" for field in FIELDS
    )
    is_header_sql = f"{_field_position_sql('name')} IS NOT NULL AND {_field_position_sql('tax_id')} IS NOT NULL"
    rows = with_block(sheet_rows)
    row_text = F.concat_ws("|", "cells")
    flags = {
        "may_be_header": _is_header_candidate(row_text),
        "has_label": has_footer_label(),
        "has_total": is_grand_total(row_text),
    }
    return (
        rows.withColumns(flags)
        .withColumn("cells", F.expr("IF(may_be_header OR has_total, cells, NULL)"))
        .withColumns(
            {
                "keys": F.when(F.expr("may_be_header"), F.transform("cells", text_key)),
                "total_cells": F.when(
                    F.expr("has_total"), F.transform("cells", is_grand_total)
                ),
            }
        )
        .groupBy(
            *BLOCK_KEY,
            "has_label",
            "total_cells",
            F.expr(
                f"IF({is_header_sql}, struct(row_no AS header_row, {positions_sql}), NULL) AS header"
            ),
            # Keep candidates in the header search range in separate groups, because they may precede the header.
            F.expr(
                f"IF({' OR '.join(flags)}, least(row_no, {HEADER_SEARCH_ROWS}), NULL) AS depth"
            ),
        )
        .agg(F.expr("min(row_no) AS first_row"), F.expr("count(*) AS n_rows"))
    )


def build_report_outlines(candidates: DataFrame) -> DataFrame:
    """Return one row per block with its `n_rows` and its report's `header_row`, column positions and `cutoff_row`."""
    is_footer_sql = "first_row > header.header_row AND (has_label OR get(total_cells, header.batch_idx))"
    is_valid_sql = " AND ".join(
        f"header.{field}_idx IS NOT NULL" for field in REQUIRED_FIELDS
    )
    return (
        candidates.withColumn(
            "header", F.expr("min(header) OVER (PARTITION BY report_id)")
        )
        .withColumns(
            {
                "cutoff_row": F.expr(
                    f"min(IF({is_footer_sql}, first_row, NULL)) OVER (PARTITION BY report_id)"
                ),
                "is_first_block": F.expr(
                    "block = min(block) OVER (PARTITION BY report_id)"
                ),
            }
        )
        .groupBy(*BLOCK_KEY, "is_first_block", "header", "cutoff_row")
        .agg(F.expr("sum(n_rows) AS n_rows"))
        .selectExpr(
            *BLOCK_KEY,
            "is_first_block",
            "n_rows",
            "header.*",
            f"{is_valid_sql} AS is_accepted",
            "cutoff_row",
        )
    )


def _is_header_candidate(row_text: Column) -> Column:
    """Build a cheap prefilter for header rows that has no false negatives.

    Normalization preserves visible ASCII, so every header has a cell with no visible ASCII besides the letters of 'CPF'.
    """
    letters = "".join(HEADER_ALIASES["tax_id"])
    has_candidate_cell = row_text.rlike(
        rf"(?i)(?:\A|\|)[\P{{Graph}}{letters}]++(?:\||\z)"
    )
    return F.expr(f"row_no >= 0 AND row_no < {HEADER_SEARCH_ROWS}") & has_candidate_cell


def _field_position_sql(field: str) -> str:
    """Return SQL for the field's zero-based index in `keys`: the leftmost match of the highest-priority alias."""
    positions_sql = ", ".join(
        f"nullif(array_position(keys, '{alias}'), 0)" for alias in HEADER_ALIASES[field]
    )
    return f"CAST(coalesce({positions_sql}) - 1 AS INT)"
