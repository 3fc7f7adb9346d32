"""Approximate aggregations using sketches whose size does not grow with the record count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.operators.ledger import with_benefit_year
from rateio.operators.people import filter_with_tax_id

# HyperLogLog with 2^13 registers: about 4 kB per sketch at most, and a standard error of 1.2%.
_REGISTER_BITS = 13
# Quantiles have a relative rank error of at most 1/2000 within each group.
_PERCENTILE_ACCURACY = 2000
PERCENTILES = (10, 50, 90, 99)


def build_people_sketches(ledger: DataFrame) -> DataFrame:
    """Count the records with a tax ID and build a mergeable HLL sketch of those IDs, per contract and month."""
    return (
        filter_with_tax_id(ledger)
        .groupBy("contract", "benefit_month")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr(f"hll_sketch_agg(tax_id, {_REGISTER_BITS}) AS people"),
        )
    )


def estimate_distinct_people(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct people per contract, by year and overall ('all')."""
    return (
        sketches.withColumn(
            "time_span",
            F.expr("explode(array(date_format(benefit_month, 'yyyy'), 'all'))"),
        )
        .groupBy("contract", "time_span")
        .agg(
            F.expr("sum(n_records) AS n_records"),
            F.expr("hll_sketch_estimate(hll_union_agg(people)) AS approx_people"),
        )
    )


def estimate_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate percentiles of positive amounts per contract and year. Each result is an amount actually paid.

    Spark's sketch uses doubles, which cannot represent every decimal, so estimates are joined back to the exact amounts.
    """
    group_keys = ["contract", "benefit_year"]
    amounts = with_benefit_year(ledger.filter("amount > 0")).selectExpr(
        *group_keys, "amount", "CAST(amount AS DOUBLE) AS rounded"
    )
    quantiles_sql = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    estimates = (
        amounts.groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr(
                f"percentile_approx(rounded, array({quantiles_sql}), {_PERCENTILE_ACCURACY}) AS found"
            ),
        )
        .selectExpr(*group_keys, "n_records", "posexplode(found) AS (place, rounded)")
    )
    return (
        estimates.join(amounts.distinct(), [*group_keys, "rounded"])
        .groupBy(*group_keys, "n_records")
        .agg(
            *(
                F.expr(f"min(IF(place = {index}, amount, NULL)) AS p{percentile}")
                for index, percentile in enumerate(PERCENTILES)
            )
        )
    )
