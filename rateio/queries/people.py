"""Employee analytics over the ledger."""

from pyspark.sql import DataFrame, SparkSession

from rateio.jobs.inputs import Inputs
from rateio.operators import people, sketches
from rateio.queries import output_folder
from rateio.sinks.tables import publish


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees paid more than once in a month, within a report or across branches."""
    return people.duplicate_payments(Inputs(spark, data_dir).ledger("tax_id", "amount"))


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees who joined, stayed in or left each contract month over month."""
    return people.roster_changes(Inputs(spark, data_dir).ledger("tax_id"))


def contract_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute employee transfers between contracts and the associated cost."""
    return people.contract_transfers(Inputs(spark, data_dir).ledger("tax_id", "amount"))


def benefit_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's periods of consecutive paid months and the gaps between them."""
    return people.benefit_spells(
        Inputs(spark, data_dir).ledger_records("tax_id", "amount")
    )


def annual_statements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate payments by employee and calendar year. Writes the `statements` table."""
    statements = people.annual_statements(
        Inputs(spark, data_dir).ledger("row_no", "name", "tax_id", "amount")
    )
    return publish(statements, f"{output_folder(spark, output)}/statements")


def resolve_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster mistyped and borrowed tax IDs that may refer to the same employee."""
    return people.resolve_employees(
        Inputs(spark, data_dir).ledger_records("name", "tax_id", "amount")
    )


def suggest_tax_id_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for missing or invalid tax IDs using the branch's records from other months."""
    return people.suggest_tax_ids(
        Inputs(spark, data_dir).ledger_records("name", "tax_id", "amount")
    )


def approx_people_per_contract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct employees per contract, by year and overall. Writes the `people_sketches` table."""
    monthly_sketches = sketches.build_people_sketches(
        Inputs(spark, data_dir).ledger("tax_id")
    )
    return sketches.estimate_distinct_people(
        publish(monthly_sketches, f"{output_folder(spark, output)}/people_sketches")
    )
