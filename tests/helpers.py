"""Helpers for building input tables and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rateio.queries import sql
from rateio.sources.tables import SCHEMAS

HEADER = ["NOME", "CPF", "POSTO", "LOTE", "VALOR"]
MAPPING_HEADER = ["Nome_EasyApp", "CONTRATO"]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def build_sheet_rows(sheet_id: int, sheet: list[list], start: int = 0) -> list[tuple]:
    """Convert a sheet to rows of `report_rows` or `mapping_rows`."""
    return [(sheet_id, row_no, cells) for row_no, cells in enumerate(sheet, start)]


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows of the named input table as one Parquet file."""
    fields = (field.split() for field in SCHEMAS[table].split(","))
    schema = pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in fields)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples (nulls first), optionally selecting only `columns`."""
    collected = (frame.select(*columns) if columns else frame).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(
    data_dir: str, name: str, query: str = "SELECT * FROM result"
) -> duckdb.DuckDBPyRelation:
    """Run `query` in DuckDB, with the library's SQL file `name` available as the `result` CTE."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection.sql(f"WITH result AS ({sql.build_statement(name)}) {query}")


def assert_matches_sql(result_df: DataFrame, data_dir: str, name: str) -> int:
    """Assert that columns and rows match the reference SQL, ignoring row order, and return the row count."""
    expected = run_sql(data_dir, name)
    assert result_df.columns == expected.columns
    actual_counts = _count_rows(result_df.collect())
    expected_counts = _count_rows(expected.fetchall())
    assert (
        list(actual_counts - expected_counts),
        list(expected_counts - actual_counts),
    ) == ([], [])
    return actual_counts.total()


def _count_rows(records: list[tuple]) -> Counter:
    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize_value, row)) for row in records)


def final_plan(frame: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
