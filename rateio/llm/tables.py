"""Reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `data_dir/name.parquet` (a file or directory), preserving any extra columns. The required columns are:

    - `documents`: `doc_id`, `text`, `source`
    - `labels`: `doc_id`, `quality` and `toxic` (0 or 1), for a subset of the documents
    - `embeddings`: `vec_id`, `embedding`
    - `pages`: `page_id`, `url`, `html`
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
