"""Select payments for manual review using outlier detection and stratified random sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.plans.medians import compute_lower_medians
from rateio.plans.ordering import with_running_total
from rateio.plans.partitioning import skew_join

_PEER_GROUP_KEYS = ["contract", "benefit_month"]


def find_amount_outliers(ledger: DataFrame, min_peers: int = 5) -> DataFrame:
    """Return records above twice, or below a quarter of, the median amount for their contract and month."""
    medians = compute_lower_medians(ledger, "amount", _PEER_GROUP_KEYS).filter(
        f"n_values >= {min_peers} AND median > 0"
    )
    return (
        skew_join(ledger, medians, _PEER_GROUP_KEYS)
        .filter("amount > 2 * median OR 4 * amount < median")
        .selectExpr(
            "report_id",
            "row_no",
            *_PEER_GROUP_KEYS,
            "tax_id",
            "amount",
            "median AS median_amount",
            "IF(amount > median, 'high', 'low') AS direction",
        )
    )


def audit_sample(
    ledger: DataFrame, records_per_draw: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of exactly ceil(n / `records_per_draw`) from each contract and month of n records.

    Each record's sort key (`ticket`) is a hash of its ID, so reruns and task retries are deterministic. The lowest
    keys are selected, and only keys below a conservative threshold are sorted (Meng, ICML 2013). The probability that
    too few pass is below 1e-20 per stratum, in which case the job fails rather than return an undersized sample.
    """
    strata = ledger.groupBy(*_PEER_GROUP_KEYS).agg(
        F.expr("count(*) AS stratum_size"),
        F.expr(
            f"(count(*) + {records_per_draw - 1}) DIV {records_per_draw} AS n_draws"
        ),
    )
    candidates = (
        skew_join(ledger, strata, _PEER_GROUP_KEYS)
        .selectExpr(
            *strata.columns,
            "report_id",
            "row_no",
            "tax_id",
            "amount",
            f"xxhash64({seed}, report_id, row_no) / pow(2, 64) + 0.5 AS ticket",
        )
        .filter("ticket * stratum_size <= n_draws + 10 * sqrt(n_draws) + 50")
    )
    order = ["ticket", "report_id", "row_no"]
    return (
        with_running_total(
            candidates, F.lit(1), "draw_no", keys=_PEER_GROUP_KEYS, order=order
        )
        .filter(
            "IF(group_total < n_draws, raise_error('Too few tickets; use another seed.'), draw_no <= n_draws)"
        )
        .select(
            *_PEER_GROUP_KEYS,
            "draw_no",
            "stratum_size",
            "report_id",
            "row_no",
            "tax_id",
            "amount",
        )
    )
