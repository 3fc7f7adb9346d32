"""Tests that incremental table updates are idempotent and independent of batch boundaries."""

from datetime import datetime

from rateio.jobs.inputs import Inputs
from rateio.jobs.ledger import StoredLedger
from rateio.jobs.mapping_upkeep import ContractOutputs, merge_new_versions
from rateio.operators.mapping import Mappings
from rateio.queries.mapping import rerun_after_mapping_update
from rateio.sinks.tables import StoredTable
from rateio.sources.tables import SCHEMAS
from tests.helpers import assert_matches_sql, rows


def test_only_newer_non_empty_upload_replaces_report(spark, tmp_path):
    record_keys_df = spark.createDataFrame(
        [(1, 1), (2, 1), (2, 2), (3, 1), (5, 1)], "report_id LONG, row_no LONG"
    )
    assigned_df = record_keys_df.selectExpr(
        "*",
        "'' AS name",
        "'' AS tax_id",
        "'' AS post",
        "CAST(1 AS DECIMAL(24, 6)) AS amount",
        "'A' AS contract",
    )

    def load_upload(report_id: int, day: int, branch_id: int = 1) -> list[tuple]:
        upload = (
            report_id,
            branch_id,
            "va.xlsx",
            datetime(2025, 6, day),
            None,
            None,
            None,
            None,
        )
        ledger = StoredLedger(spark, str(tmp_path))
        ledger.load(
            spark.createDataFrame([upload, upload], SCHEMAS["report_uploads"]),
            assigned_df,
        )
        return rows(ledger.read(), "report_id", "row_no")

    report_2_rows = [(2, 1), (2, 2)]
    assert load_upload(2, day=10) == report_2_rows
    assert load_upload(2, day=10) == report_2_rows
    assert load_upload(1, day=5) == report_2_rows
    assert load_upload(4, day=20) == report_2_rows
    assert load_upload(3, day=10) == [(3, 1)]
    assert load_upload(5, day=1, branch_id=2) == [(3, 1), (5, 1)]


def test_incremental_load_does_not_read_stored_records_or_other_months(
    spark, branch_tables, tmp_path
):
    inputs = Inputs(spark, branch_tables)
    ledger = StoredLedger(spark, str(tmp_path))
    uploads_df = inputs.table("report_uploads")
    assigned_df = inputs.stored_assigned_records()
    ledger.load(uploads_df.filter("report_id != 3"), assigned_df)

    # Corrupt all files outside the March partition of `winners` to verify that they are not read.
    unrelated_paths = set(tmp_path.rglob("*.parquet")) - set(
        tmp_path.glob("winners/*/*2025-03-01/*")
    )
    original_contents = {path: path.read_bytes() for path in unrelated_paths}
    for path in original_contents:
        path.write_bytes(b"damaged")
    ledger.load(uploads_df.filter("report_id = 3"), assigned_df)
    for path, content in original_contents.items():
        path.write_bytes(content)

    assert_matches_sql(ledger.read(), branch_tables, "monthly_ledger")
    ledger.compact()
    assert rows(
        spark.read.parquet(f"{tmp_path}/ledger"), *ledger.read().columns
    ) == rows(ledger.read())


def test_mapping_merge_resumes_from_last_commit(spark, awkward_tables, tmp_path):
    mappings = Inputs(spark, awkward_tables).mappings
    early_mappings = Mappings(
        mappings.sheet_rows, mappings.versions.filter("saved_at < '2025-01-15'")
    )
    merge_new_versions(early_mappings, str(tmp_path), versions_per_commit=1)
    for _ in range(2):
        assert_matches_sql(
            merge_new_versions(mappings, str(tmp_path)),
            awkward_tables,
            "merge_mapping_versions",
        )
    assert StoredTable(spark, f"{tmp_path}/mapping").progress() == {
        "merged": [5, 2, 7, 1, 4]
    }


def test_late_arriving_mapping_version_is_recorded_as_skipped(
    spark, awkward_tables, tmp_path
):
    mappings = Inputs(spark, awkward_tables).mappings
    before_df = merge_new_versions(
        Mappings(mappings.sheet_rows, mappings.versions.filter("mapping_id != 2")),
        str(tmp_path),
    )
    assert rows(merge_new_versions(mappings, str(tmp_path))) == rows(before_df)
    assert rows(StoredTable(spark, f"{tmp_path}/skipped_versions").read()) == [
        (2, "superseded"),
        (3, "unusable"),
    ]


def test_incremental_update_matches_full_refresh_and_is_idempotent(
    spark, awkward_tables, tmp_path
):
    inputs = Inputs(spark, awkward_tables)
    outputs = ContractOutputs(spark, str(tmp_path))
    changes_df = rerun_after_mapping_update(spark, awkward_tables, str(tmp_path))
    assert set(rows(changes_df, "outcome")) == {
        ("created",),
        ("removed",),
        ("rewritten",),
    }
    expected = rows(inputs.assigned_records())
    assert (
        rows(spark.read.parquet(f"{tmp_path}/records").drop("commit", "bucket"))
        == expected
    )
    assert rows(outputs.update(inputs.lookup)) == []
    assert rows(outputs.read()) == expected
