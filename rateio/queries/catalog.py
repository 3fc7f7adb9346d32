"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rateio.queries import (
    exports,
    files,
    mapping,
    parsing,
    people,
    posts,
    predictions,
    spend,
    streams,
    summaries,
    uploads,
    validation,
)

_MODULES = (
    files,
    exports,
    parsing,
    summaries,
    mapping,
    validation,
    uploads,
    people,
    spend,
    posts,
    streams,
    predictions,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: func
        for module in _MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }
