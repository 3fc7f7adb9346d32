"""Map the distinct raw values in record cells to their cleaned values. Each distinct value is cleaned only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.functions.money import amount_outcome, parse_amount
from rateio.functions.tax_ids import clean_tax_id, extract_digits
from rateio.functions.text import text_key


def key_spellings(record_rows: DataFrame) -> DataFrame:
    """Return the match key for each distinct raw name or post."""
    cells = record_rows.selectExpr(
        "stack(2, 'name', name_cell, 'post', post_cell) AS (field, raw_text)"
    )
    return _count_by_value(cells).select(
        "field", "raw_text", text_key("raw_text").alias("text_key"), "n_records"
    )


def tax_id_spellings(record_rows: DataFrame) -> DataFrame:
    """Return the cleaned tax ID and original digit count for each distinct raw value."""
    return _count_by_value(record_rows.selectExpr("tax_id_cell AS raw_text")).select(
        "raw_text",
        clean_tax_id("raw_text").alias("tax_id"),
        F.length(extract_digits("raw_text")).alias("n_digits"),
        "n_records",
    )


def amount_spellings(record_rows: DataFrame) -> DataFrame:
    """Parse each distinct raw amount, with an `outcome` that distinguishes literal zeros from parse failures."""
    return _count_by_value(record_rows.selectExpr("amount_cell AS raw_text")).select(
        "raw_text",
        amount_outcome("raw_text").alias("outcome"),
        parse_amount("raw_text").alias("amount"),
        "n_records",
    )


def _count_by_value(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*cells.columns).agg(F.expr("count(*) AS n_records"))
