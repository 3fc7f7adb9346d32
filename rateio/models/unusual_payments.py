"""Rank each month's payments by an anomaly score based on how rare similar payments are in the ledger.

Each record has a few coarse categorical features. Its score is the mean of their joint surprisal and the sum of their
marginal surprisals, in bits. A raise that comes with a new post therefore scores low, while the same raise scores high
for one person whose post is unchanged and whose colleagues did not get it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.plans.medians import compute_lower_medians
from rateio.plans.ordering import with_row_number
from rateio.plans.partitioning import skew_join
from rateio.plans.scratch import materialize

FEATURES = (
    "amount_against_post",
    "amount_against_history",
    "history",
    "payments_in_month",
    "post_staffing",
)
TAX_ID_SKEW_THRESHOLD = 10_000

_PERSON_MONTH_KEYS = ["tax_id", "benefit_month"]
# The largest payment of the latest month.
_LARGEST_PAYMENT_SQL = "max(struct(benefit_month, amount, post_key))"


def score_payments(
    ledger: DataFrame, skew_threshold: int = TAX_ID_SKEW_THRESHOLD
) -> DataFrame:
    """Return every ledger record with its anomaly `score`, monthly `rank_no` and top feature (`main_reason`)."""
    features = materialize(_extract_features(ledger, skew_threshold), "traits")
    scored = skew_join(
        features,
        materialize(_compute_anomaly_scores(features), "surprise"),
        list(FEATURES),
    ).drop(*FEATURES)
    ranked = with_row_number(
        scored,
        "rank_no",
        keys=["benefit_month"],
        order=[F.desc("score"), "report_id", "row_no"],
    )
    return ranked.select(*scored.columns, "rank_no")


def _extract_features(ledger: DataFrame, skew_threshold: int) -> DataFrame:
    history_sql = """CASE WHEN tax_id = '' THEN 'unidentified'
                      WHEN before IS NULL THEN 'first payment'
                      WHEN before.benefit_month < add_months(benefit_month, -1) THEN 'returned'
                      WHEN before.post_key != post_key THEN 'changed post'
                      ELSE 'stayed' END"""
    return _with_context(ledger, skew_threshold).selectExpr(
        *(
            "report_id",
            "row_no",
            "benefit_month",
            "tax_id",
            "post",
            "contract",
            "amount",
        ),
        "median AS post_median",
        "before.amount AS previous_amount",
        f"{_ratio_bucket_sql('median')} AS amount_against_post",
        f"{_ratio_bucket_sql('before.amount')} AS amount_against_history",
        f"{history_sql} AS history",
        "least(coalesce(n_payments, 1), 3) AS payments_in_month",
        "IF(n_values > 1, 'shared', 'alone') AS post_staffing",
    )


def _with_context(ledger: DataFrame, skew_threshold: int) -> DataFrame:
    """Add the `median` and `n_values` per post and month, and the person's payment history.

    Most people have few payments, so a window computes their history in one shuffle. A tax ID with more than
    `skew_threshold` payments, such as a placeholder, would overload one task, so it is aggregated by month separately
    and joined back to its payments.
    """
    peer_keys = ["post_key", "benefit_month"]
    medians = materialize(
        compute_lower_medians(ledger.filter("amount > 0"), "amount", peer_keys),
        "medians",
    )
    hot_keys = materialize(
        ledger.groupBy("tax_id").count().filter(f"count > {skew_threshold}"),
        "common_tax_ids",
    )
    non_skewed, skewed = (
        skew_join(ledger, hot_keys, ["tax_id"], how)
        for how in ("left_anti", "left_semi")
    )
    skewed_with_history = skew_join(
        skew_join(skewed, medians, peer_keys, "left"),
        _aggregate_person_months(skewed),
        _PERSON_MONTH_KEYS,
        "left",
    )
    return _with_history(skew_join(non_skewed, medians, peer_keys, "left")).unionByName(
        skewed_with_history
    )


def _with_history(payments: DataFrame) -> DataFrame:
    """Add the person's `n_payments` in that month and `before`, the largest payment of their previous paid month."""
    # Payments without a tax ID or month have no history, so salt each into its own window partition.
    salt = F.expr(
        "IF(tax_id != '' AND benefit_month IS NOT NULL, NULL, xxhash64(report_id, row_no))"
    )
    window_sql = "PARTITION BY tax_id, loner ORDER BY benefit_month RANGE BETWEEN"
    return payments.withColumn("loner", salt).selectExpr(
        "* EXCEPT (loner)",
        f"IF(loner IS NULL, count(*) OVER ({window_sql} CURRENT ROW AND CURRENT ROW), NULL) AS n_payments",
        f"IF(loner IS NULL, {_LARGEST_PAYMENT_SQL} OVER ({window_sql} UNBOUNDED PRECEDING AND 1 PRECEDING), NULL) AS before",
    )


def _aggregate_person_months(ledger: DataFrame) -> DataFrame:
    """Count payments per person and month, and add `before`, the largest payment of their previous paid month."""
    return (
        ledger.filter("tax_id != ''")
        .groupBy(*_PERSON_MONTH_KEYS)
        .agg(
            F.expr("count(*) AS n_payments"),
            F.expr(f"{_LARGEST_PAYMENT_SQL} AS largest"),
        )
        .withColumn(
            "before",
            F.expr("lag(largest) OVER (PARTITION BY tax_id ORDER BY benefit_month)"),
        )
        .drop("largest")
    )


def _ratio_bucket_sql(baseline: str) -> str:
    """Build SQL that buckets the ratio of the amount to `baseline` in log2 steps of 0.5, capped at 16x either way."""
    return f"""CASE WHEN amount < 0 THEN 'negative'
                    WHEN amount = 0 THEN 'zero'
                    WHEN ({baseline} > 0) IS NOT TRUE THEN 'nothing to compare'
                    ELSE CAST(greatest(-8, least(8, floor(2 * (log2(amount) - log2({baseline})) + 0.5))) AS STRING) END"""


def _compute_anomaly_scores(features: DataFrame) -> DataFrame:
    """Score each combination of feature values. There are at most a few thousand, regardless of ledger size."""
    counts = (
        features.groupBy(*FEATURES)
        .count()
        .withColumn("n_all", features.selectExpr("count(*)").scalar())
    )
    marginal_bits = {
        f"{feature}_bits": F.expr(
            f"log2(n_all / sum(count) OVER (PARTITION BY {feature}))"
        )
        for feature in FEATURES
    }
    reasons_sql = ", ".join(
        f"struct({feature}_bits AS bits, '{feature}' AS trait)" for feature in FEATURES
    )
    return counts.withColumns(marginal_bits).selectExpr(
        *FEATURES,
        f"(log2(n_all / count) + {' + '.join(marginal_bits)}) / 2 AS score",
        f"greatest({reasons_sql}).trait AS main_reason",
    )
