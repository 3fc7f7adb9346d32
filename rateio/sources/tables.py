"""Input table schemas and readers."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "report_rows": "report_id BIGINT, row_no BIGINT, cells ARRAY<STRING>",
    "report_uploads": (
        "report_id BIGINT, branch_id BIGINT, file_name STRING, uploaded_at TIMESTAMP_NTZ,"
        " ref_month INT, ref_year INT, include_unmapped BOOLEAN, mapping_id BIGINT"
    ),
    "mapping_rows": "mapping_id BIGINT, row_no BIGINT, cells ARRAY<STRING>",
    "mapping_versions": "mapping_id BIGINT, origin STRING, file_name STRING, saved_at TIMESTAMP_NTZ",
    "report_files": "file_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, content BINARY",
    "mapping_files": "mapping_file_id BIGINT, file_name STRING, saved_at TIMESTAMP_NTZ, content BINARY",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `data_dir/name.parquet`, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_mapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mapping workbooks, renaming columns to match the schema shared by all file tables."""
    mapping_files_df = read_table(spark, data_dir, "mapping_files")
    return mapping_files_df.withColumnsRenamed(
        {"mapping_file_id": "file_id", "saved_at": "received_at"}
    )
