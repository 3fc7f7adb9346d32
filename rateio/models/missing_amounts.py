"""Impute employee amounts that are missing, unparseable or zero.

The benefit is a daily rate, set by post, times the month's working days. The estimate is therefore the median of the
most specific peer group that has enough known amounts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.plans.medians import compute_medians_from_counts, value_counts
from rateio.plans.partitioning import skew_join

# Peer groups from most to least specific, each with its minimum number of known amounts.
_PEER_GROUPS = (
    (("post_key", "benefit_month"), 3),
    (("tax_id",), 2),
    (("post_key",), 3),
    (("contract", "benefit_month"), 3),
    ((), 1),
)
_RECORD_COLUMNS = [
    "report_id",
    "row_no",
    "tax_id",
    "contract",
    "benefit_month",
    "amount",
]
_HOLD_OUT_ONE_IN = 50


def impute_missing_amounts(ledger: DataFrame) -> DataFrame:
    """Return an `estimated_amount` for every record that has a tax ID and a zero amount."""
    return _estimate_from_peers(
        ledger.filter("tax_id != '' AND amount = 0"), ledger.filter("amount > 0")
    ).drop("amount")


def evaluate_holdout_error(ledger: DataFrame) -> DataFrame:
    """Return one row of imputation error metrics, measured on a holdout sample of known amounts."""
    known_records = ledger.filter("amount > 0")
    is_holdout = F.expr(
        f"tax_id != '' AND pmod(xxhash64(report_id, row_no), {_HOLD_OUT_ONE_IN}) = 0"
    )
    return _estimate_from_peers(
        known_records.filter(is_holdout), known_records.filter(~is_holdout)
    ).selectExpr(
        "count(*) AS n_held_out",
        "avg(abs(estimated_amount - amount)) AS mean_absolute_error",
        "percentile_approx(abs(estimated_amount / amount - 1), 0.5) AS median_relative_error",
    )


def _estimate_from_peers(
    target_records: DataFrame, known_records: DataFrame
) -> DataFrame:
    target_groups = _with_peer_groups(target_records)
    # Aggregate before the join, which would otherwise sort the widest group (the whole ledger) in a single task.
    counts = value_counts(_with_peer_groups(known_records), "amount", ["peers"])
    matched_counts = skew_join(
        counts, target_groups.select("peers").distinct(), ["peers"], "left_semi"
    )
    return (
        skew_join(
            target_groups,
            compute_medians_from_counts(matched_counts, "amount", ["peers"]),
            ["peers"],
            "left",
        )
        .groupBy(*_RECORD_COLUMNS)
        .agg(
            F.expr(
                "min_by(CAST(median AS DOUBLE), width) FILTER (WHERE n_values >= n_needed) AS estimated_amount"
            )
        )
    )


def _with_peer_groups(records: DataFrame) -> DataFrame:
    """Expand to one row per record and peer group, with the hashed group key in `peers`."""
    groups_sql = ", ".join(
        f"{level}, xxhash64({', '.join((str(level), *columns))}), {min_count}"
        for level, (columns, min_count) in enumerate(_PEER_GROUPS)
    )
    return records.selectExpr(
        *_RECORD_COLUMNS,
        f"stack({len(_PEER_GROUPS)}, {groups_sql}) AS (width, peers, n_needed)",
    )
