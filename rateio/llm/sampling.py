"""Size-limited samples for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, size: int, n_rows: int | None = None) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `size` distinct rows.

    Rows are downsampled before sorting, so that no task sorts many more than `size`. Pass an approximate row count
    as `n_rows` to avoid a `count()`.
    """
    row_hash = F.xxhash64(*df.columns)
    n_rows = df.count() if n_rows is None else n_rows
    return (
        df.filter(F.pmod(row_hash, F.lit(max(n_rows, 1))) < 4 * size)
        .distinct()
        .orderBy(row_hash)
        .limit(size)
    )
