"""Parse the rows of print-formatted report sheets into clean employee records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateio.conventions import (
    FIELDS,
    HEADER_SEARCH_ROWS,
    MAP_CODE_LABELS,
    PERIOD_LABELS,
    REQUIRED_FIELDS,
    SEPARATOR_LABEL,
    SUBTOTAL_MARKER,
)
from rateio.functions.money import parse_amount
from rateio.functions.tax_ids import clean_tax_id
from rateio.functions.text import contains_any, label_value, starts_with_any, trimmed
from rateio.operators.outline import (
    BLOCK_KEY,
    POSITION_COLUMNS,
    has_footer_label,
    is_grand_total,
    materialize_outline,
    with_block,
)

RECORD_COLUMNS = ["report_id", "row_no", "name", "tax_id", "post", "amount"]


@dataclass(frozen=True)
class Reports:
    """A collection of report sheets (`report_id`, `row_no`, `cells`) and their outline.

    Column order varies by report. The outline stores it as data, so a single query plan handles all reports.
    """

    sheet_rows: DataFrame
    outline: DataFrame

    @classmethod
    def from_rows(cls, sheet_rows: DataFrame) -> "Reports":
        """Create an instance from sheet rows, building the outline in a single scan."""
        return cls(sheet_rows, materialize_outline(sheet_rows))

    def only(self, report_ids: DataFrame) -> "Reports":
        """Filter to the reports whose `report_id` is in `report_ids`."""
        return Reports(
            self.sheet_rows, self.outline.join(report_ids, "report_id", "left_semi")
        )

    def between(self, first_id: int, last_id: int) -> "Reports":
        """Filter to an inclusive range of report IDs. The predicate is pushed down to the scan."""
        in_range = F.col("report_id").between(first_id, last_id)
        return Reports(self.sheet_rows.filter(in_range), self.outline.filter(in_range))

    def layouts(self) -> DataFrame:
        """Return one row per report with its header row, column positions and missing required fields."""
        missing_fields_sql = ", ".join(
            f"IF({field}_idx IS NULL, '{field}', NULL)" for field in REQUIRED_FIELDS
        )
        return self.outline.filter("is_first_block").selectExpr(
            "report_id",
            "header_row",
            *POSITION_COLUMNS,
            f"array_compact(array({missing_fields_sql})) AS missing_fields",
            "is_accepted",
        )

    def verdicts(self) -> DataFrame:
        """Return each report's layout validation result, with a rejection `reason` that is null if accepted."""
        return self.layouts().selectExpr(
            "report_id",
            "is_accepted",
            f"""CASE WHEN header_row IS NULL THEN 'no header within the first {HEADER_SEARCH_ROWS} rows'
                     WHEN NOT is_accepted THEN 'the header has no column for: ' || array_join(missing_fields, ', ')
                END AS reason""",
        )

    def classified(self) -> DataFrame:
        """Return every sheet row with its `kind`, its report's outline and the raw `<field>_cell` of each field."""
        return extract_field_cells(
            with_block(self.sheet_rows).join(self.outline, BLOCK_KEY)
        ).withColumn("kind", _row_kind())

    def record_rows(self) -> DataFrame:
        """Return the rows classified as employee records."""
        return self.classified().filter("kind = 'record'")

    def records(self) -> DataFrame:
        """Return cleaned employee records with non-null `name`, `tax_id`, `post` and `amount`."""
        return clean_cells(self.record_rows()).selectExpr(*RECORD_COLUMNS)

    def metadata(self) -> DataFrame:
        """Return one row per accepted report: the last period and map code below its header, and its `cutoff_row`."""
        accepted = self.outline.filter("is_accepted")
        label_rows = (
            with_block(self.sheet_rows)
            .selectExpr(*BLOCK_KEY, "row_no", "get(cells, 0) AS label")
            .filter(starts_with_any("label", *PERIOD_LABELS, *MAP_CODE_LABELS))
            .withColumns(
                {
                    "is_period": starts_with_any("label", *PERIOD_LABELS),
                    "value": label_value("label"),
                }
            )
        )
        return (
            accepted.join(label_rows, BLOCK_KEY, "left")
            .groupBy("report_id")
            .agg(
                F.expr(
                    "max_by(value, row_no) FILTER (WHERE row_no > header_row AND is_period) AS period_text"
                ),
                F.expr(
                    "max_by(value, row_no) FILTER (WHERE row_no > header_row AND NOT is_period) AS map_code"
                ),
                F.expr("min(cutoff_row) AS cutoff_row"),
            )
        )


def extract_field_cells(df: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Add a `<field>_cell` column per field, read from `cells` at `<field>_idx` and defaulting to ''."""
    return df.selectExpr(
        "*",
        *(f"coalesce(get(cells, {field}_idx), '') AS {field}_cell" for field in fields),
    )


def clean_cells(df: DataFrame) -> DataFrame:
    """Add `name`, `tax_id`, `post` and `amount` by cleaning the extracted cells."""
    return df.withColumns(
        {
            "name": trimmed("name_cell"),
            "tax_id": clean_tax_id("tax_id_cell"),
            "post": trimmed("post_cell"),
            "amount": parse_amount("amount_cell"),
        }
    )


def _row_kind() -> Column:
    footer_kind = F.when(
        has_footer_label() | is_grand_total("batch_cell"), "footer"
    ).otherwise("after_footer")
    return F.coalesce(
        F.expr("""CASE WHEN NOT is_accepted THEN 'rejected'
                       WHEN row_no < header_row THEN 'title'
                       WHEN row_no = header_row THEN 'header' END"""),
        F.when(F.expr("row_no >= cutoff_row"), footer_kind),
        F.when(
            starts_with_any("name_cell", SEPARATOR_LABEL, indented=True), "separator"
        ),
        F.when(contains_any("batch_cell", SUBTOTAL_MARKER), "subtotal"),
        F.expr("IF(name_cell = '' AND tax_id_cell = '', 'blank', 'record')"),
    )
