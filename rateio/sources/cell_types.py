"""Type-tagged strings for workbook cells that hold a boolean, error or date rather than text or a plain number."""

import datetime
import re

# IDs of Excel's built-in date and time formats, including the East Asian ones.
_DATE_FORMATS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)

# Literals and modifiers in a format code: quoted text, escaped or padding characters, colours and locales.
_FORMAT_LITERAL_PATTERN = re.compile(
    r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^]]*\]', re.IGNORECASE
)

# Epochs of the 1900 date system (valid from March 1900 onwards) and the 1904 date system.
_EPOCHS = datetime.datetime(1899, 12, 30), datetime.datetime(1904, 1, 1)


class Boolean(str):
    """A boolean cell value: 'True' or 'False'."""

    kind = "boolean"


class Error(str):
    """An error code such as '#DIV/0!'."""

    kind = "error"


class Date(str):
    """A date or time, usually formatted as 'YYYY-MM-DD HH:MM:SS'. It never parses as an amount."""

    kind = "date"


def is_date_format(format_id: int, format_code: str | None) -> bool:
    """Return whether a number format is a date or time, using the workbook's `format_code` if set, else `format_id`."""
    if format_code is None:
        return format_id in _DATE_FORMATS
    return bool(
        re.search(
            "[dmyhs]",
            _FORMAT_LITERAL_PATTERN.sub("", format_code).partition(";")[0],
            re.IGNORECASE,
        )
    )


def date_of_serial(stored: str, from_1904: bool) -> Date:
    """Convert an Excel serial date to a `Date`, rounded to the nearest second."""
    try:
        return Date(
            _EPOCHS[from_1904]
            + datetime.timedelta(seconds=round(float(stored) * 86_400))
        )
    except (OverflowError, ValueError):
        return Date(f"day {stored}")


def date_of_text(stored: str) -> Date:
    """Parse an ISO date string. Time-only values and durations are returned unparsed, prefixed with 'time'."""
    try:
        return Date(
            datetime.datetime.fromisoformat(stored).replace(microsecond=0, tzinfo=None)
        )
    except ValueError:
        return Date(f"time {stored}")
