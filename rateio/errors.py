"""Custom exceptions."""


class MappingError(ValueError):
    """Raised when a job's mapping is missing, is unreadable or lacks a required column.

    This fails the whole job. An invalid report never does; it is recorded as a status row instead.
    """


class SheetNotFoundError(Exception):
    """Raised when a readable workbook lacks the requested sheet or has no worksheets."""

    def __init__(self, sheet_name: str | None):
        super().__init__(
            f"there is no sheet named {sheet_name}"
            if sheet_name
            else "the workbook lists no sheet"
        )
