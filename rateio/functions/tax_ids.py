"""Clean and validate the CPF, Brazil's 11-digit personal tax ID."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rateio.functions.text import null_to_empty

TAX_ID_LENGTH = 11


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except Unicode decimal digits. Null becomes ''."""
    return F.regexp_replace(null_to_empty(text), r"\P{Nd}+", "")


def clean_tax_id(text: Column | str) -> Column:
    """Extract the digits and restore the leading zeros that spreadsheets drop.

    Returns '' if there are no digits. Long values are never truncated.
    """
    digits = extract_digits(text)
    return F.when(
        F.length(digits).isin(*range(1, TAX_ID_LENGTH)),
        F.lpad(digits, TAX_ID_LENGTH, "0"),
    ).otherwise(digits)


def is_placeholder(tax_id: Column | str) -> Column:
    """Return whether a cleaned tax ID is a single repeated digit, a common placeholder for an unknown ID."""
    return F.rlike(tax_id, F.lit(r"\A(.)\1*+\z"))


def tax_id_fault(column: str) -> Column:
    """Return the reason a card provider would reject the cleaned tax ID in `column`, or null if it is valid."""
    return (
        F.when(F.col(column) == "", "missing")
        .when(~F.col(column).rlike(rf"\A[0-9]{{{TAX_ID_LENGTH}}}\z"), "shape")
        .when(is_placeholder(column), "repeated_digit")
        .when(
            _has_invalid_check_digit(column, 10) | _has_invalid_check_digit(column, 11),
            "check_digit",
        )
    )


def _has_invalid_check_digit(column: str, position: int) -> Column:
    """Return whether the modulo-11 check fails. Digits before `position` are weighted from `position` down to 2."""
    *base_digits, check_digit = (
        f"(ascii(substr(`{column}`, {i}, 1)) - ascii('0'))"
        for i in range(1, position + 1)
    )
    weighted_sum = " + ".join(
        f"{digit} * {position - i}" for i, digit in enumerate(base_digits)
    )
    return F.expr(f"10 * ({weighted_sum}) % 11 % 10 != {check_digit}")
