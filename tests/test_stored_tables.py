"""Tests for atomic table and file writes."""

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rateio import storage
from rateio.plans.scratch import materialize
from rateio.sinks.contract_table import read_by_contract, write_by_contract
from rateio.sinks.tables import StoredTable, publish
from tests.helpers import rows

SCHEMA = "key STRING, value INT"
OTHER_FIELDS = [
    "1L AS report_id",
    "'' AS name",
    "'' AS tax_id",
    "'' AS post",
    "0.0 AS amount",
]


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(
        spark, str(tmp_path / "a [table] 100%"), key=["key"], schema=SCHEMA
    )


@pytest.fixture
def frame(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def test_missing_table_reads_as_empty_only_with_known_schema(spark, table):
    assert rows(table.read()) == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, table.path).read()


def test_parquet_readers_see_only_current_rows_after_overwrite(spark, frame, tmp_path):
    for row in (("a", 1), ("b", 2)):
        publish(frame(row), str(tmp_path))
    assert rows(spark.read.parquet(str(tmp_path)), "key", "value") == [("b", 2)]
    assert pq.read_table(next(tmp_path.glob("_superseded/*/commit=*")))[
        "key"
    ].to_pylist() == ["a"]


def test_rewrite_interrupted_after_commit_is_visible(
    spark, frame, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), partition_by="value")
    table.replace(frame(("a", 1), ("b", 2), ("c", 3)))
    with monkeypatch.context() as patch:
        patch.setattr(storage, "move_folder", lambda *_: None)
        table.rewrite([1, 2], frame(("d", 1)))
    assert rows(table.read()) == [("c", 3), ("d", 1)]
    table.append(frame(("e", 2)))
    for stored_df in (table.read(), spark.read.parquet(str(tmp_path))):
        assert rows(stored_df, "key", "value") == [("c", 3), ("d", 1), ("e", 2)]


def test_upsert_replaces_rows_by_key_and_deletes_keys_without_new_rows(
    spark, table, frame
):
    table.append(frame(("a", 1), ("a", 2), ("b", 3), ("", 4)), {"step": 1})
    table.upsert(
        frame(("a", 5), ("c", 6)), frame(("a", 0), ("a", 0), ("b", 0)), {"step": 2}
    )
    table.append(frame(("b", 7)))
    expected = [("", 4), ("a", 5), ("b", 7), ("c", 6)]
    assert rows(StoredTable(spark, table.path).read()) == expected
    table.compact()
    assert (rows(table.read()), table.progress()) == (expected, {"step": 2})


def test_failed_write_leaves_table_unchanged(table, frame):
    table.replace(frame(("a", 1)), {"step": 1})
    failing_df = frame(("b", 2), ("c", 3)).selectExpr(
        "key", "IF(value = 3, raise_error('lost'), value) AS value"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(failing_df, {"step": 2})
    assert (rows(table.read()), table.progress()) == ([("a", 1)], {"step": 1})
    table.append(frame(("d", 4)))
    assert rows(table.read()) == [("a", 1), ("d", 4)]


def test_empty_partitioned_table_preserves_columns(frame, tmp_path):
    assert publish(frame(), str(tmp_path), partition_by="key").columns == [
        "key",
        "value",
    ]


def test_interrupted_file_write_preserves_existing_file(tmp_path):
    base_uri = f"file:{tmp_path}"
    storage.write_file(base_uri, "a/file.gz", b"old")
    with pytest.raises(ConnectionError), storage.create_file(
        base_uri, "a/file.gz"
    ) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert [path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()] == [
        b"old"
    ]


def test_read_by_contract_prunes_other_partitions(spark, tmp_path):
    contracts = ["", "007", "7", "A/B", "A:B", "a/b", "é" * 300]
    records_df = spark.createDataFrame(
        enumerate(contracts), "row_no LONG, contract STRING"
    ).selectExpr("*", *OTHER_FIELDS)
    for _ in range(2):
        write_by_contract(records_df, str(tmp_path))
    assert rows(read_by_contract(spark, str(tmp_path)), *records_df.columns) == rows(
        records_df
    )

    # Corrupt the files of all other contracts to verify that they are not read.
    for path in tmp_path.rglob("*.parquet"):
        if "=007" not in str(path):
            path.write_bytes(b"damaged")
    assert rows(
        read_by_contract(spark, str(tmp_path), "007"), "row_no", "contract"
    ) == [(1, "007")]


def test_writes_one_partition_per_contract_at_high_cardinality(spark, tmp_path):
    records_df = spark.range(700).selectExpr(
        "id AS row_no", "string(id) AS contract", *OTHER_FIELDS
    )
    write_by_contract(records_df.limit(3), str(tmp_path))
    write_by_contract(records_df, str(tmp_path))
    assert len(list(tmp_path.glob("commit=*/contract_folder=*"))) == 700
    assert rows(spark.read.parquet(str(tmp_path)), "row_no") == rows(
        records_df, "row_no"
    )


def test_large_contract_spans_files_with_consecutive_line_numbers(
    spark, tmp_path, with_settings
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records_df = (
        spark.range(1000)
        .repartition(5)
        .selectExpr("id * 1000 AS row_no", "'A' AS contract", *OTHER_FIELDS)
    )
    write_by_contract(materialize(records_df, "records"), str(tmp_path))
    line_nos_per_file = [
        pq.ParquetFile(path).read()["line_no"].to_pylist()
        for path in sorted(tmp_path.rglob("*.parquet"))
    ]
    assert len(line_nos_per_file) > 1
    assert sum(line_nos_per_file, []) == list(range(1, 1001))
