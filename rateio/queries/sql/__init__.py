"""DuckDB SQL reference implementations of the queries. Tests compare them with Spark on the same input tables.

These statements favour clear correctness over performance and share no logic with the Spark jobs. Each file defines
one relation and declares its dependencies in a `-- uses:` line.
"""

import functools
import re
import sys
import unicodedata
from importlib import resources


def build_statement(name: str) -> str:
    """Build a complete SELECT statement for the relation in `name.sql`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{_read_sql_source(relation)})"
        for relation in _resolve_dependencies(name)
    )
    sql = f"WITH {ctes}\nSELECT * FROM {name}"
    for placeholder, value in _unicode_tables().items():
        sql = sql.replace(placeholder, value)
    return sql


def has_statement(name: str) -> bool:
    """Return whether `name.sql` exists."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def _read_sql_source(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the relation and its transitive dependencies in topological order, dependencies first."""
    direct_deps = [
        dep
        for line in re.findall(r"^-- uses: (.+)$", _read_sql_source(name), re.MULTILINE)
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    relation
                    for dep in direct_deps
                    for relation in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


@functools.cache
def _unicode_tables() -> dict[str, str]:
    """Build SQL literals for Unicode data that DuckDB lacks: all whitespace characters and ASCII folding mappings."""

    def quote_literal(text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    characters = list(map(chr, range(sys.maxunicode + 1)))
    ascii_folds = {
        character: "".join(
            filter(str.isascii, unicodedata.normalize("NFKD", character))
        )
        for character in filter(unicodedata.decomposition, characters)
    }
    return {
        ":white_space": f"concat({', '.join(f'chr({ord(space)})' for space in filter(str.isspace, characters))})",
        ":ascii_folds": ", ".join(
            f"({quote_literal(character)}, {quote_literal(folded)})"
            for character, folded in ascii_folds.items()
            if folded
        ),
    }
