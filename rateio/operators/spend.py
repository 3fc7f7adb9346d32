"""Ledger aggregations for finance: spend by contract, month, branch and post."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.functions.money import TOTAL, combined_totals, money_sum
from rateio.operators.ledger import with_benefit_year
from rateio.plans.partitioning import skew_join

_N_PEOPLE_AGG = "count(DISTINCT nullif(tax_id, '')) AS n_people"


def compute_monthly_totals(ledger_totals: DataFrame) -> DataFrame:
    """Aggregate `n_records` and `total_amount` by contract and benefit month."""
    return ledger_totals.groupBy("contract", "benefit_month").agg(*combined_totals())


def compute_monthly_trend(ledger_totals: DataFrame) -> DataFrame:
    """Compute each contract's monthly spend, month-over-month change, year-to-date total and share of the month's spend.

    Gaps between a contract's first and last month are filled with zeros.
    """
    monthly_totals = compute_monthly_totals(ledger_totals)
    grand_totals = monthly_totals.groupBy("benefit_month").agg(
        money_sum("total_amount", "month_amount")
    )
    contract_window = "OVER (PARTITION BY contract ORDER BY benefit_month)"
    ytd_window = (
        "OVER (PARTITION BY contract, year(benefit_month) ORDER BY benefit_month)"
    )
    trend = (
        monthly_totals.selectExpr(
            "*",
            f"coalesce(add_months(lead(benefit_month) {contract_window}, -1), benefit_month) AS idle_until",
        )
        .selectExpr(
            "*",
            "posexplode(sequence(benefit_month, idle_until, INTERVAL 1 MONTH)) AS (n_later, month)",
        )
        .selectExpr(
            "contract",
            "month AS benefit_month",
            "IF(n_later = 0, n_records, 0) AS n_records",
            "IF(n_later = 0, total_amount, 0) AS total_amount",
        )
        .selectExpr(
            "*",
            f"CAST(total_amount - lag(total_amount) {contract_window} AS {TOTAL}) AS change_amount",
            f"CAST(sum(total_amount) {ytd_window} AS {TOTAL}) AS year_to_date",
        )
    )
    share_sql = "try_divide(CAST(total_amount AS DOUBLE), CAST(month_amount AS DOUBLE)) AS month_share"
    return skew_join(trend, grand_totals, ["benefit_month"], "left").selectExpr(
        *trend.columns, share_sql
    )


def spend_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up spend and headcount by month, contract and branch, with subtotals at each level."""
    level_sql = """CASE WHEN grouping(benefit_month) = 1 THEN 'all'
                    WHEN grouping(contract) = 1 THEN 'month'
                    WHEN grouping(branch_id) = 1 THEN 'contract'
                    ELSE 'branch' END AS level_name"""
    keys = ["benefit_month", "contract", "branch_id"]
    return (
        ledger.rollup(*keys)
        .agg(
            F.expr(level_sql),
            F.expr("count(*) AS n_records"),
            F.expr(_N_PEOPLE_AGG),
            money_sum("amount", "total_amount"),
        )
        .select("level_name", *keys, "n_records", "n_people", "total_amount")
    )


def pivot_spend_by_month(ledger_totals: DataFrame) -> DataFrame:
    """Pivot spend to one row per contract and year, with a column per month. Months without records are null."""
    month_aggs = (
        F.expr(
            f"CAST(sum(total_amount) FILTER (WHERE month(benefit_month) = {month}) AS {TOTAL}) AS m{month:02d}"
        )
        for month in range(1, 13)
    )
    by_year = with_benefit_year(ledger_totals).groupBy("contract", "benefit_year")
    return by_year.agg(*month_aggs, money_sum("total_amount", "total_amount"))


def get_top_posts(ledger: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` posts by spend for each contract and year."""
    group_keys = ["contract", "benefit_year"]
    posts = (
        with_benefit_year(ledger)
        .groupBy(*group_keys, "post_key")
        .agg(F.expr(_N_PEOPLE_AGG), money_sum("amount", "total_amount"))
    )
    # Spark applies the top-N limit per partition before the window's shuffle, however many posts a contract has.
    rank_sql = "row_number() OVER (PARTITION BY contract, benefit_year ORDER BY total_amount DESC, post_key) AS rank_no"
    top_posts = posts.selectExpr(
        *group_keys, rank_sql, "post_key", "n_people", "total_amount"
    ).filter(f"rank_no <= {top_n}")
    return top_posts.join(
        posts.groupBy(*group_keys).agg(money_sum("total_amount", "contract_amount")),
        group_keys,
    )
