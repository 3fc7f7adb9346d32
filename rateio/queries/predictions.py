"""Model-based queries. Those that can be evaluated write their metrics to the `evaluation` table."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession

from rateio.jobs.inputs import Inputs
from rateio.models import (
    column_roles,
    forecast,
    missing_amounts,
    post_contracts,
    unusual_payments,
)
from rateio.operators.spend import compute_monthly_totals
from rateio.plans.concurrency import run_concurrently
from rateio.plans.scratch import materialize
from rateio.queries import output_folder
from rateio.sinks.tables import publish

# Fixed to keep forecasts deterministic; the CLI passes next month instead.
TARGET_MONTH = datetime.date(2026, 1, 1)

_log = logging.getLogger(__name__)


def predict_post_contracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each post's contract from the text of registered posts, to fill mapping gaps and flag suspect entries."""
    inputs = Inputs(spark, data_dir)
    output = output_folder(spark, output)
    predictions = post_contracts.predict_contracts(
        *inputs.with_lookup(inputs.post_counts)
    )
    predictions = publish(predictions, f"{output}/predictions")
    _publish_evaluation(post_contracts.accuracy(predictions), output)
    return predictions


def forecast_contract_spend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_month: datetime.date = TARGET_MONTH,
) -> DataFrame:
    """Forecast each contract's spend in the target month from prior months, for budgeting."""
    output = output_folder(spark, output)
    history = compute_monthly_totals(Inputs(spark, data_dir).ledger_totals())
    forecasts = publish(
        forecast.forecast_spend(history, target_month), f"{output}/forecasts"
    )
    _publish_evaluation(forecast.evaluate_forecasts(forecasts), output)
    return forecasts


def estimate_missing_amounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing, unparseable or zero amounts that would leave an employee unpaid."""
    output = output_folder(spark, output)
    ledger = materialize(
        Inputs(spark, data_dir).ledger("row_no", "tax_id", "post_key", "amount"),
        "ledger",
    )
    estimates, _ = run_concurrently(
        spark,
        lambda: publish(
            missing_amounts.impute_missing_amounts(ledger), f"{output}/estimates"
        ),
        lambda: _publish_evaluation(
            missing_amounts.evaluate_holdout_error(ledger), output
        ),
    )
    return estimates


def infer_column_roles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer each report's name, tax ID, post and amount columns from their values, to recover rejected reports."""
    reports = Inputs(spark, data_dir).reports
    output = output_folder(spark, output)
    roles = column_roles.infer_roles(
        reports.sheet_rows, reports.layouts(), min_full_rows=5
    )
    roles = publish(roles, f"{output}/column_roles")
    _publish_evaluation(
        column_roles.evaluate_accuracy(roles, reports.layouts()), output
    )
    return roles


def rescue_rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from reports with rejected headers using inferred column roles, for manual review."""
    reports = Inputs(spark, data_dir).reports
    roles = materialize(
        column_roles.infer_roles(reports.sheet_rows, reports.layouts()), "column_roles"
    )
    return column_roles.recover_rejected_reports(reports, roles).records()


def score_unusual_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's records by an anomaly score combining amount, post and history."""
    ledger = Inputs(spark, data_dir).ledger(
        "row_no", "tax_id", "post", "post_key", "amount"
    )
    return unusual_payments.score_payments(materialize(ledger, "ledger"))


def _publish_evaluation(evaluation: DataFrame, output: str) -> None:
    _log.info(
        "Evaluation: %s", publish(evaluation, f"{output}/evaluation").first().asDict()
    )
