"""Column expressions for benefit months. A month is represented by the date of its first day."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rateio.conventions import FIRST_YEAR, LAST_YEAR, MONTH_NAMES


def month_after(moment: Column | str) -> Column:
    """Return the calendar month after a date or timestamp, since the benefit is paid a month in advance."""
    return F.date_add(F.last_day(moment), 1)


def is_valid_month(month: Column) -> Column:
    """Return whether a month override is in range, or null if it is not set."""
    return month.between(1, 12)


def is_valid_year(year: Column) -> Column:
    """Return whether a year override is in range, or null if it is not set."""
    return year.between(FIRST_YEAR, LAST_YEAR)


def benefit_month(moment: Column | str, month: Column, year: Column) -> Column:
    """Return the month after `moment`, applying valid `month` and `year` overrides independently."""
    default_month = month_after(moment)
    return F.make_date(
        F.when(is_valid_year(year), year).otherwise(F.year(default_month)),
        F.when(is_valid_month(month), month).otherwise(F.month(default_month)),
        F.lit(1),
    )


def month_label(month: Column | str) -> Column:
    """Format the month as 'MM-YYYY'."""
    return F.date_format(month, "MM-yyyy")


def month_name(month: Column | str) -> Column:
    """Return the Portuguese name of the month."""
    return F.elt(F.month(month), *map(F.lit, MONTH_NAMES))
