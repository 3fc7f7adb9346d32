"""Export all records as a single table partitioned by contract, with no size limit."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateio.operators.outline import BLOCK_KEY, with_block
from rateio.plans.ordering import compute_partition_offsets
from rateio.plans.scratch import materialize
from rateio.sinks.tables import StoredTable

_PARTITION_COLUMN = "contract_folder"


def write_by_contract(assigned_records: DataFrame, path: str) -> None:
    """Overwrite the table at `path` with the records, numbered in source order within each report and contract.

    One range shuffle handles both numbering and file layout. Small contracts get one file; large ones are split at
    block boundaries, with numbering offset by the preceding blocks' row count. `assigned_records` is read repeatedly.
    """
    records = with_block(assigned_records)
    range_keys = [_PARTITION_COLUMN, "contract", *BLOCK_KEY]
    block_offsets = compute_partition_offsets(
        records, F.lit(1), keys=["report_id", "contract"], piece="block"
    ).filter("offset > 0")
    lines = (
        records.join(
            materialize(block_offsets, "offsets"), ["contract", *BLOCK_KEY], "left"
        )
        .withColumn(_PARTITION_COLUMN, _partition_value(F.col("contract")))
        .repartitionByRange(*range_keys)
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*range_keys).orderBy("row_no")),
        )
        .sortWithinPartitions(*range_keys, "row_no")
        .withColumn("line_no", F.expr("coalesce(offset, 0) + place"))
        .select(
            "report_id",
            "row_no",
            "contract",
            "line_no",
            "name",
            "tax_id",
            "post",
            "amount",
            _PARTITION_COLUMN,
        )
    )
    StoredTable(
        assigned_records.sparkSession, path, partition_by=_PARTITION_COLUMN
    ).replace(lines)


def read_by_contract(
    spark: SparkSession, path: str, contract: str | None = None
) -> DataFrame:
    """Read one contract's rows using partition pruning, or all rows if `contract` is None."""
    lines = StoredTable(spark, path).read()
    if contract is not None:
        lines = lines.filter(
            (F.col(_PARTITION_COLUMN) == _partition_value(F.lit(contract)))
            & (F.col("contract") == contract)
        )
    return lines.drop(_PARTITION_COLUMN)


def _partition_value(contract: Column) -> Column:
    """Build a partition value from a slug and a hash, as raw names can be empty, too long or differ only by case."""
    slug = F.left(F.regexp_replace(contract, "[^A-Za-z0-9]+", "-"), F.lit(40))
    return F.concat_ws("-", slug, F.hex(F.xxhash64(contract)))
