"""Write a draft of the next mapping workbook for manual review. The current mapping is not modified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateio.conventions import (
    DRAFT_NAME,
    DRAFT_HEADERS,
    MAPPING_SHEET,
    NA_VALUES,
    MAX_SHEET_ROWS,
)
from rateio.errors import MappingError
from rateio.functions.money import AMOUNT_TYPE
from rateio.functions.text import trimmed
from rateio.operators.mapping import build_lookups, parse_mapping_entries
from rateio.plans.ordering import with_row_number
from rateio.plans.partitioning import with_shuffle_hint
from rateio.sinks.manifests import publish_manifest
from rateio.sinks.workbooks import render_workbooks, write_workbooks
from rateio.sources.workbooks import decode_sheets


def write_draft(
    entries: DataFrame,
    lookup: DataFrame,
    output: str,
    sheet_lines: int = MAX_SHEET_ROWS - 1,
) -> DataFrame:
    """Write `entries` sorted by `post_key` to workbooks under `draft`, and return the rows read back from them.

    Each workbook holds at most `sheet_lines` entries. Raises `MappingError` if reloading the files as a mapping does
    not preserve the contract of every key in the current `lookup`.
    """
    entry_lines = with_row_number(entries, "place", keys=[], order=["post_key"]).select(
        F.expr(f"(place - 1) DIV {sheet_lines} + 1 AS part_no"),
        F.expr(f"(place - 1) % {sheet_lines} + 1 AS line_no"),
        F.array(*map(_escape_na_value, ("post", "contract", "source"))).alias("texts"),
    )
    n_parts = max(-(-entries.count() // sheet_lines), 1)
    headers = entries.sparkSession.range(1, n_parts + 1).select(
        "id", F.lit(0), F.lit(list(DRAFT_HEADERS))
    )
    lines = entry_lines.union(headers).withColumns(
        {
            "is_record": F.col("line_no") > 0,
            "amount": F.lit(None).cast(AMOUNT_TYPE),
            "sheet_title": F.lit(MAPPING_SHEET),
        }
    )
    draft_dir = f"{output}/draft"
    written_files = write_workbooks(
        render_workbooks(lines, ["part_no"]),
        draft_dir,
        F.format_string(DRAFT_NAME, "part_no"),
    )
    files = publish_manifest(written_files, f"{output}/manifest", draft_dir).selectExpr(
        "part_no AS file_id",
        "path AS file_name",
        "localtimestamp() AS received_at",
        "path",
    )

    rows = decode_sheets(files, MAPPING_SHEET).rows_as("mapping_id")
    reloaded = parse_mapping_entries(rows, trimmed(F.get("cells", 2)).alias("source"))
    if unmatched := lookup.join(
        with_shuffle_hint(build_lookups(reloaded)),
        ["post_key", "contract"],
        "left_anti",
    ).first():
        raise MappingError(
            f"The draft does not keep the contract {unmatched.contract!r} of the post {unmatched.post_key!r}."
        )
    line_no_expr = f"(mapping_id - 1) * {sheet_lines} + row_no AS line_no"
    return reloaded.select(
        "post_key",
        F.expr(line_no_expr),
        trimmed("post").alias("post"),
        "contract",
        "source",
    )


def _escape_na_value(name: str) -> Column:
    """Append a space to values that would otherwise be read as missing, such as '' and 'NA'."""
    return F.when(
        F.col(name).isin(*sorted(NA_VALUES)), F.concat(name, F.lit(" "))
    ).otherwise(F.col(name))
