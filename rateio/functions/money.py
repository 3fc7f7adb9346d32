"""Parse, format and aggregate Brazilian currency amounts using exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rateio.functions.text import trimmed

# Use decimals rather than doubles so that sums do not depend on partitioning.
AMOUNT_TYPE = "DECIMAL(24, 6)"
TOTAL = "DECIMAL(34, 6)"

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def parse_amount(text: Column | str) -> Column:
    """Parse an amount to six decimal places, returning 0 if it is missing or invalid."""
    return F.ifnull(try_parse_amount(text), F.lit(0))


def try_parse_amount(text: Column | str) -> Column:
    """Parse an amount, returning null if it is missing, non-numeric or out of range.

    Dots are thousands separators only if a comma is present, so 'R$ 1.234,56' and '1234.56' parse to the same value.
    """
    normalized = _normalize_number_text(text)
    decimal_value = normalized.try_cast(AMOUNT_TYPE)
    # Treat tiny values as zero: rounding a decimal such as 1e-999999999 would first expand it to a billion digits.
    scientific_value = F.when(F.abs(normalized.try_cast("double")) < 1e-9, 0).otherwise(
        decimal_value
    )
    return F.when(normalized.rlike(rf"{_DECIMAL_PATTERN}\z"), decimal_value).when(
        normalized.rlike(rf"{_DECIMAL_PATTERN}[eE][+-]?[0-9]+\z"), scientific_value
    )


def amount_outcome(text: Column | str) -> Column:
    """Return the parse status: 'parsed', or 'missing' or 'invalid' for amounts that default to zero."""
    return (
        F.when(_normalize_number_text(text) == "", "missing")
        .when(F.isnull(try_parse_amount(text)), "invalid")
        .otherwise("parsed")
    )


def _normalize_number_text(text: Column | str) -> Column:
    stripped = trimmed(F.replace(F.replace(text, F.lit("R$")), F.lit(" ")))
    thousands_separator = F.when(F.contains(text, F.lit(",")), ".").otherwise("")
    return F.replace(F.replace(stripped, thousands_separator), F.lit(","), F.lit("."))


def format_brl(amount: Column | str) -> Column:
    """Format an amount as 'R$ 1.234,56', rounding half to even."""
    return F.concat(F.lit("R$ "), F.translate(F.format_number(amount, 2), ",.", ".,"))


def money_sum(expression: str, alias: str) -> Column:
    """Return the exact sum of a SQL expression as `alias`, defaulting to 0 for empty or all-null input."""
    return F.expr(f"CAST(coalesce(sum({expression}), 0) AS {TOTAL}) AS {alias}")


def record_totals() -> tuple[Column, Column]:
    """Return the `n_records` and `total_amount` aggregates for record-level rows."""
    return F.expr("count(*) AS n_records"), money_sum("amount", "total_amount")


def combined_totals() -> tuple[Column, Column]:
    """Return the `n_records` and `total_amount` aggregates for pre-aggregated rows."""
    return F.expr("sum(n_records) AS n_records"), money_sum(
        "total_amount", "total_amount"
    )
