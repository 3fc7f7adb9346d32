"""Data quality checks for records that pass cleaning but cannot be paid without correction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.conventions import HEADER_ALIASES, SUBTOTAL_MARKER
from rateio.functions.money import money_sum, try_parse_amount
from rateio.functions.tax_ids import tax_id_fault
from rateio.functions.text import text_key
from rateio.operators.reports import RECORD_COLUMNS, clean_cells

# Maps each check to its SQL failure condition. "leftovers" covers repeated headers and subtotals in the name column.
QUALITY_CHECKS = {
    "no_name": "name = ''",
    "no_tax_id": "tax_id = ''",
    "no_post": "post = ''",
    "bad_amount": "stated_amount IS NULL",
    "negative": "amount < 0",
    "leftovers": f"name_key = '{HEADER_ALIASES['name'][0]}' OR startswith(name_key, '{SUBTOTAL_MARKER.upper()}')",
}


def with_faults(record_rows: DataFrame) -> DataFrame:
    """Clean the records and add a `faults` array listing the quality checks that each one fails."""
    checks_sql = ", ".join(
        f"IF({condition}, '{check}', NULL)"
        for check, condition in QUALITY_CHECKS.items()
    )
    return (
        clean_cells(record_rows)
        .withColumns(
            {
                "name_key": text_key("name"),
                "stated_amount": try_parse_amount("amount_cell"),
            }
        )
        .selectExpr(*RECORD_COLUMNS, f"array_compact(array({checks_sql})) AS faults")
    )


def count_faults(checked_records: DataFrame) -> DataFrame:
    """Count, per report, the records that fail each check and the records that pass all checks."""
    return checked_records.groupBy("report_id").agg(
        F.expr("count(*) AS n_records"),
        *(
            F.expr(f"count_if(array_contains(faults, '{check}')) AS n_{check}")
            for check in QUALITY_CHECKS
        ),
        F.expr("count_if(size(faults) = 0) AS n_clean"),
    )


def find_invalid_tax_ids(records: DataFrame) -> DataFrame:
    """Return the tax IDs that a card provider would reject, with their record count, report count and total amount."""
    # explode() blocks predicate pushdown. A pushed-down filter would repeat the cell cleaning for every digit.
    return (
        records.withColumn("reason", F.explode(F.array(tax_id_fault("tax_id"))))
        .filter("reason IS NOT NULL")
        .groupBy("tax_id", "reason")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count(DISTINCT report_id) AS n_reports"),
            money_sum("amount", "total_amount"),
        )
    )


def find_name_conflicts(records: DataFrame) -> DataFrame:
    """Return the tax IDs that appear under multiple names, with the two most frequent names of each."""
    name_counts = (
        records.withColumn("name_key", text_key("name"))
        .filter("tax_id != '' AND name_key != ''")
        .groupBy("tax_id", "name_key")
        .agg(F.expr("count(*) AS n_records"))
    )
    conflicts = (
        name_counts.groupBy("tax_id")
        .agg(F.expr("count(*) AS n_names"), F.expr("sum(n_records) AS n_records"))
        .filter("n_names > 1")
    )
    # Spark applies the top-2 limit in each partition before the window's shuffle, so placeholder IDs cause no skew.
    top_names = (
        name_counts.withColumn(
            "place",
            F.expr(
                "row_number() OVER (PARTITION BY tax_id ORDER BY n_records DESC, name_key)"
            ),
        )
        .filter("place <= 2")
        .groupBy("tax_id")
        .agg(
            F.expr("min_by(name_key, place) AS usual_name"),
            F.expr("max_by(name_key, place) AS second_name"),
            F.expr("max(n_records) AS n_usual"),
        )
    )
    return conflicts.join(top_names, "tax_id").selectExpr(
        "* EXCEPT (n_usual)", "n_records - n_usual AS n_other"
    )
