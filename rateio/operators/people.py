"""Person-level analysis of the ledger. A person is identified by a non-empty tax ID.

Placeholder IDs can cause heavy skew, so every window function here runs after the records are aggregated by month.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.functions.money import TOTAL, combined_totals, money_sum, record_totals
from rateio.functions.tax_ids import is_placeholder, tax_id_fault
from rateio.functions.text import text_key
from rateio.operators.ledger import with_latest_month, with_benefit_year
from rateio.plans.components import link_to_hubs, with_components
from rateio.plans.partitioning import skew_join
from rateio.plans.scratch import materialize

_PERSON_MONTH_WINDOW = "OVER (PARTITION BY tax_id ORDER BY benefit_month)"
_BRANCH_NAME_KEY = ["branch_id", "name_key"]
_CONTRACTS_AGG = "array_sort(collect_set(contract)) AS contracts"


def filter_with_tax_id(ledger: DataFrame) -> DataFrame:
    """Return the records with a non-empty tax ID."""
    return ledger.filter("tax_id != ''")


def filter_paid_records(ledger: DataFrame) -> DataFrame:
    """Return the records with a non-empty tax ID and a positive amount."""
    return filter_with_tax_id(ledger).filter("amount > 0")


def duplicate_payments(ledger: DataFrame) -> DataFrame:
    """Find people paid more than once in a month, with the amount paid in excess of their largest payment."""
    payments = filter_paid_records(ledger)
    key_cols = ["benefit_month", "tax_id"]
    # Find the few duplicate keys with a cheap count, so the costlier distinct aggregations run only on those.
    duplicate_keys = payments.groupBy(*key_cols).count().filter("count > 1")
    return (
        skew_join(payments, duplicate_keys, key_cols, "left_semi")
        .groupBy(*key_cols)
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count(DISTINCT branch_id) AS n_branches"),
            F.expr(_CONTRACTS_AGG),
            money_sum("amount", "total_amount"),
            F.expr(f"CAST(sum(amount) - max(amount) AS {TOTAL}) AS excess_amount"),
        )
    )


def roster_changes(ledger: DataFrame) -> DataFrame:
    """Count the people who stayed, joined and left since the previous calendar month, per contract and month."""
    membership = (
        filter_with_tax_id(ledger)
        .selectExpr(
            "contract",
            "tax_id",
            "stack(2, benefit_month, true, add_months(benefit_month, 1), false) AS (benefit_month, is_own)",
        )
        .groupBy("contract", "benefit_month", "tax_id")
        .agg(
            F.expr("bool_or(is_own) AS is_on"), F.expr("bool_or(NOT is_own) AS was_on")
        )
    )
    changes = membership.groupBy("contract", "benefit_month").agg(
        F.expr("count_if(is_on) AS n_people"),
        F.expr("count_if(is_on AND was_on) AS n_stayed"),
        F.expr("count_if(NOT was_on) AS n_joined"),
        F.expr("count_if(NOT is_on) AS n_left"),
    )
    return (
        with_latest_month(changes, ledger)
        .filter("benefit_month <= latest_month")
        .drop("latest_month")
    )


def contract_transfers(ledger: DataFrame) -> DataFrame:
    """Aggregate month-over-month transfers between contracts, based on each person's main (highest-paying) contract."""
    main_contracts = (
        filter_with_tax_id(ledger)
        .groupBy("tax_id", "benefit_month", "contract")
        .agg(money_sum("amount", "amount"))
        .groupBy("tax_id", "benefit_month")
        .agg(F.expr("min(struct(-amount AS negated, contract)) AS main"))
    )
    return (
        main_contracts.selectExpr(
            "benefit_month",
            f"lag(benefit_month) {_PERSON_MONTH_WINDOW} AS earlier_month",
            f"lag(main.contract) {_PERSON_MONTH_WINDOW} AS from_contract",
            "main.contract AS to_contract",
            "-main.negated AS amount",
        )
        .filter(
            "earlier_month = add_months(benefit_month, -1) AND from_contract != to_contract"
        )
        .groupBy("benefit_month", "from_contract", "to_contract")
        .agg(F.expr("count(*) AS n_people"), money_sum("amount", "moved_amount"))
    )


def benefit_spells(ledger: DataFrame) -> DataFrame:
    """Return each person's periods of consecutive paid months and the gap in months before each (gaps and islands)."""
    month_index_sql = "year(benefit_month) * 12 + month(benefit_month)"
    return (
        filter_paid_records(ledger)
        .groupBy("tax_id", "benefit_month")
        .agg(money_sum("amount", "amount"))
        .selectExpr(
            "*",
            f"{month_index_sql} - row_number() {_PERSON_MONTH_WINDOW} AS spell",
            f"{month_index_sql} - lag({month_index_sql}) {_PERSON_MONTH_WINDOW} - 1 AS gap",
        )
        .groupBy("tax_id", "spell")
        .agg(
            F.expr("min(benefit_month) AS first_month"),
            F.expr("max(benefit_month) AS last_month"),
            F.expr("CAST(count(*) AS INT) AS n_months"),
            money_sum("amount", "total_amount"),
            F.expr("min_by(gap, benefit_month) AS gap_months"),
        )
        .drop("spell")
    )


def annual_statements(ledger: DataFrame) -> DataFrame:
    """Aggregate payments per person and year, using the latest non-empty name recorded in that year."""
    return (
        with_benefit_year(filter_with_tax_id(ledger))
        .groupBy("tax_id", "benefit_year")
        .agg(
            F.expr(
                "coalesce(max_by(name, (benefit_month, report_id, row_no)) FILTER (WHERE name != ''), '') AS name"
            ),
            F.expr("bit_count(bit_or(shiftleft(1, month(benefit_month)))) AS n_months"),
            F.expr(_CONTRACTS_AGG),
            money_sum("amount", "total_amount"),
        )
    )


def suggest_tax_ids(ledger: DataFrame) -> DataFrame:
    """For each missing or invalid tax ID, suggest the most frequent valid one with the same branch and name.

    Rows without a name have no candidates but are still included.
    """
    identities = materialize(
        _aggregate_by_identity(ledger).withColumn("reason", tax_id_fault("tax_id")),
        "sightings",
    )
    suggestions = (
        identities.filter("reason IS NULL AND name_key != ''")
        .groupBy(*_BRANCH_NAME_KEY)
        .agg(
            F.expr("min(struct(-n_records, tax_id)).tax_id AS suggested_tax_id"),
            F.expr("count(*) AS n_candidates"),
        )
    )
    return skew_join(
        identities.filter("reason IS NOT NULL"), suggestions, _BRANCH_NAME_KEY, "left"
    ).selectExpr(
        *_BRANCH_NAME_KEY,
        "tax_id",
        "reason",
        "n_records",
        "total_amount",
        "suggested_tax_id",
        "coalesce(n_candidates, 0) AS n_candidates",
    )


def resolve_employees(ledger: DataFrame) -> DataFrame:
    """Group tax IDs into connected components, linking those that share a name within a branch."""
    identities = materialize(
        _aggregate_by_identity(
            filter_with_tax_id(ledger).filter(~is_placeholder("tax_id"))
        ),
        "sightings",
    )
    edges = link_to_hubs(
        identities.filter("name_key != ''"), "tax_id", _BRANCH_NAME_KEY
    )
    people = with_components(
        identities.groupBy("tax_id").agg(F.expr("sum(n_records) AS n_records")),
        "tax_id",
        edges,
    )
    groups = people.groupBy("component").agg(
        F.expr("min(struct(-n_records, tax_id)).tax_id AS main_tax_id"),
        F.expr("count(*) AS group_size"),
    )
    return skew_join(people, groups, ["component"]).select(
        "tax_id", "main_tax_id", "group_size", "n_records"
    )


def _aggregate_by_identity(ledger: DataFrame) -> DataFrame:
    """Return totals per branch, name key and tax ID. Names repeat monthly, so pre-aggregate before normalizing them."""
    return (
        ledger.groupBy("branch_id", "name", "tax_id")
        .agg(*record_totals())
        .withColumn("name_key", text_key("name"))
        .groupBy(*_BRANCH_NAME_KEY, "tax_id")
        .agg(*combined_totals())
    )
