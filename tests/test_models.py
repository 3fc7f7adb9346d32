"""Tests for model accuracy on held-out data."""

import statistics
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from rateio.jobs.inputs import Inputs
from rateio.models import (
    column_roles,
    forecast,
    missing_amounts,
    post_contracts,
    unusual_payments,
)
from rateio.operators.reports import Reports
from rateio.queries import predictions
from rateio.sinks.tables import StoredTable
from rateio.sources.tables import SCHEMAS
from tests.helpers import HEADER, build_sheet_rows, rows, run_sql, write_tables

LOOKUP_SCHEMA = "post_key STRING, contract STRING"


def read_evaluation(spark, output_dir):
    return StoredTable(spark, f"{output_dir}/evaluation").read().first()


def ledger(spark, payments: list[tuple]):
    """Build a ledger DataFrame from (tax ID, post, month number, amount) tuples."""
    data = [
        (1, row_no, tax_id, post, post, "A", date(2025, month, 1), Decimal(amount))
        for row_no, (tax_id, post, month, amount) in enumerate(payments)
    ]
    return spark.createDataFrame(
        data,
        "report_id LONG, row_no LONG, tax_id STRING, post STRING, post_key STRING, contract STRING,"
        " benefit_month DATE, amount DECIMAL(24, 6)",
    )


def test_predicts_contracts_from_post_text(spark, sample_tables, tmp_path):
    results = predictions.predict_post_contracts(
        spark, sample_tables, str(tmp_path)
    ).collect()
    labelled = [row for row in results if row.known_contract is not None]
    accuracy = sum(
        row.predicted_contract == row.known_contract for row in labelled
    ) / len(labelled)
    metrics = read_evaluation(spark, tmp_path)
    assert accuracy == pytest.approx(metrics.held_out_accuracy)
    assert accuracy >= 0.6 > metrics.commonest_contract_accuracy
    assert {row.predicted_contract for row in results} <= {
        row.known_contract for row in labelled
    }
    assert all(0 <= row.confidence <= 1 for row in results)


def test_own_label_does_not_leak_into_prediction(spark):
    other_labels = [
        ("DOCA SUL", "B"),
        ("DOCA LESTE", "C"),
        ("COPA NORTE", "C"),
        ("SALA", "SEM_CONTRATO"),
        ("TORRE", "D"),
    ]
    keys_df = spark.createDataFrame([("DOCA NORTE",)], "post_key STRING")

    def predict(*own_labels: tuple) -> list[tuple]:
        result_df = post_contracts.predict_contracts(
            keys_df, spark.createDataFrame([*other_labels, *own_labels], LOOKUP_SCHEMA)
        )
        return rows(
            result_df.filter("post_key = 'DOCA NORTE'"),
            "predicted_contract",
            "confidence",
        )

    assert predict() == predict(("DOCA NORTE", "A")) == predict(("DOCA NORTE", "C"))


def test_single_labelled_key_has_no_prediction(spark):
    keys_df = spark.createDataFrame([("?",), ("",)], "post_key STRING")
    result_df = post_contracts.predict_contracts(
        keys_df, spark.createDataFrame([("DOCA", "A")], LOOKUP_SCHEMA)
    )
    assert rows(result_df, "post_key", "known_contract", "predicted_contract") == [
        ("?", None, "A"),
        ("DOCA", "A", None),
    ]


def test_forecast_error_is_within_tolerance_of_naive_baseline(
    spark, sample_tables, tmp_path
):
    forecast_df = predictions.forecast_contract_spend(
        spark, sample_tables, str(tmp_path)
    )
    query = """SELECT contract, coalesce(sum(amount) FILTER (benefit_month = '2025-12-01'), 0),
                      coalesce(sum(amount) FILTER (benefit_month = '2026-01-01'), 0)
               FROM result GROUP BY contract HAVING min(benefit_month) < '2026-01-01'"""
    assert rows(forecast_df.drop("forecast_amount")) == sorted(
        run_sql(sample_tables, "ledger", query).fetchall()
    )
    metrics = read_evaluation(spark, tmp_path)
    assert metrics.forecast_error <= max(
        1.5 * metrics.previous_month_error, 0.15 * metrics.actual_amount
    )


def test_forecast_ignores_spikes_gaps_and_future_data(spark):
    histories = {
        "spiky": [100, 100, 100, 900, 100, 100, 100, 900, 5000],
        "gappy": [50, 50, 50, None, 50, 50, 50, None, 5000],
        "refunds": [-5] * 8,
        "future": [None] * 8 + [7],
    }
    data = [
        (contract, date(2025, month, 1), Decimal(amount))
        for contract, amounts in histories.items()
        for month, amount in enumerate(amounts, 1)
        if amount is not None
    ]
    totals_df = spark.createDataFrame(
        data, "contract STRING, benefit_month DATE, total_amount DECIMAL(34, 6)"
    )
    forecast_df = forecast.forecast_spend(totals_df, date(2025, 9, 1))
    assert rows(forecast_df) == [
        ("gappy", 0, 5000, 50),
        ("refunds", -5, 0, 0),
        ("spiky", 900, 5000, 100),
    ]


def test_forecast_uses_history_older_than_one_year(spark):
    # Only the spikes from over a year ago indicate that the latest month's spike is transient.
    amounts = [100, 100, 100, 100, 100, 900] * 3 + [100] * 17 + [900]
    data = [
        ("A", date(2022 + i // 12, i % 12 + 1, 1), Decimal(amount))
        for i, amount in enumerate(amounts)
    ]
    totals_df = spark.createDataFrame(
        data, "contract STRING, benefit_month DATE, total_amount DECIMAL(34, 6)"
    )
    assert rows(forecast.forecast_spend(totals_df, date(2025, 1, 1))) == [
        ("A", 900, 0, 100)
    ]


def test_imputed_amounts_are_close_to_peer_median(spark, sample_tables, tmp_path):
    peer_amounts, peers_by_row = defaultdict(list), {}
    query = "SELECT report_id, row_no, tax_id, post_key, benefit_month, amount::DOUBLE FROM result"
    for report_id, row_no, tax_id, post_key, month, amount in run_sql(
        sample_tables, "ledger", query
    ).fetchall():
        if amount > 0:
            peer_amounts[post_key, month].append(amount)
        elif amount == 0 and tax_id:
            peers_by_row[report_id, row_no] = peer_amounts[post_key, month]

    imputed = predictions.estimate_missing_amounts(
        spark, sample_tables, str(tmp_path)
    ).collect()
    assert sorted(row[:2] for row in imputed) == sorted(peers_by_row)
    assert all(row.estimated_amount > 0 for row in imputed)
    ratios = [
        row.estimated_amount / statistics.median(peers_by_row[row[:2]])
        for row in imputed
        if len(peers_by_row[row[:2]]) >= 5
    ]
    assert sum(0.85 <= ratio <= 1.15 for ratio in ratios) >= 0.8 * len(ratios) > 0
    assert read_evaluation(spark, tmp_path).median_relative_error < 0.15


def test_imputation_falls_back_to_broader_groups(spark):
    known = [
        *((str(n), "DOCA", 1, 100) for n in range(3)),
        ("8", "COPA", 2, 300),
        ("8", "COPA", 3, 300),
    ]
    missing = [
        ("9", "DOCA", 1, 0),
        ("8", "SALA", 4, 0),
        ("7", "TORRE", 5, 0),
        ("", "DOCA", 1, 0),
    ]
    imputed_df = missing_amounts.impute_missing_amounts(ledger(spark, known + missing))
    assert rows(imputed_df, "tax_id", "estimated_amount") == [
        ("7", 100),
        ("8", 300),
        ("9", 100),
    ]
    assert rows(
        missing_amounts.impute_missing_amounts(ledger(spark, missing[:1])),
        "estimated_amount",
    ) == [(None,)]


def test_infers_column_roles_for_held_out_reports(spark, sample_tables, tmp_path):
    accepted_df = predictions.infer_column_roles(
        spark, sample_tables, str(tmp_path)
    ).filter("is_accepted")
    expected = set(
        rows(Inputs(spark, sample_tables).reports.layouts(), *accepted_df.columns)
    )
    accuracy = statistics.mean(row in expected for row in rows(accepted_df))
    assert accuracy == pytest.approx(read_evaluation(spark, tmp_path).held_out_accuracy)
    assert accuracy >= 0.9


def test_infers_column_roles_for_unrecognized_headers(spark):
    data_rows = [["PESSOA UM", "000.000.001-91", "Doca Sul", "L1", "10,50"]] * 5
    sheets = {i: [HEADER, *data_rows] for i in range(10)} | {
        20: [
            ["CRÉDITO", "REMESSA", "LOCAL", "DOCUMENTO", "FUNCIONÁRIO"],
            *(row[::-1] for row in data_rows),
        ],
        21: data_rows[:4],
        22: [["?"] * 4] * 5,
    }
    report_rows = [
        row
        for report_id, sheet in sheets.items()
        for row in build_sheet_rows(report_id, sheet)
    ]
    reports = Reports.from_rows(
        spark.createDataFrame(report_rows, SCHEMAS["report_rows"])
    )
    roles_df = column_roles.infer_roles(
        reports.sheet_rows, reports.layouts(), min_full_rows=5
    )
    recovered, ambiguous = rows(roles_df.filter("NOT is_accepted"))
    assert recovered == (20, False, 4, 3, 2, 0)
    assert (ambiguous[0], sorted(ambiguous[2:])) == (22, [0, 1, 2, 3])


def test_recovers_records_when_headers_are_removed(spark, sample_tables, tmp_path):
    query = (
        "SELECT report_id, header_row FROM result WHERE is_accepted ORDER BY report_id"
    )
    header_rows = dict(run_sql(sample_tables, "report_layouts", query).fetchall()[1::8])
    report_rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_tables}/report_rows.parquet").to_pylist()
    ]
    data_dir = write_tables(
        tmp_path,
        report_rows=[row for row in report_rows if header_rows.get(row[0]) != row[1]],
    )

    recovered = {
        row
        for row in rows(predictions.rescue_rejected_reports(spark, data_dir))
        if row[0] in header_rows
    }
    expected = {
        row
        for row in run_sql(sample_tables, "parse_reports").fetchall()
        if row[0] in header_rows
    }
    assert (recovered - expected, expected - recovered) == (set(), set())
    assert len(expected) > 1000


def test_short_report_recovery_applies_standard_row_filters(spark, tmp_path):
    data_row = ["PESSOA UM", "000.000.001-91", "Doca Sul", "L1", "10,50"]
    sheets = {i: [HEADER, *[data_row] * 5] for i in range(10)}
    sheets[20] = [
        ["Relatório de VA", None, None, None, "1"],
        ["FUNCIONÁRIO", "DOCUMENTO", "LOCAL", "REMESSA", "CRÉDITO"],
        ["Posto de Trabalho: Doca Sul"],
        ["SEM NADA", None, "Doca Sul"],
        data_row,
        ["SEM VALOR", *data_row[1:4]],
        [None, "3", None, "Subtotal:", "10,50"],
        [None, None, None, "Total/Geral:", "10,50"],
        ["DEPOIS DO FIM", *data_row[1:]],
    ]
    report_rows = [
        row
        for report_id, sheet in sheets.items()
        for row in build_sheet_rows(report_id, sheet)
    ]
    assert rows(
        predictions.rescue_rejected_reports(
            spark, write_tables(tmp_path, report_rows=report_rows)
        )
    ) == [
        (20, 3, "SEM NADA", "", "Doca Sul", 0),
        (20, 4, "PESSOA UM", "00000000191", "Doca Sul", Decimal("10.5")),
        (20, 5, "SEM VALOR", "00000000191", "Doca Sul", 0),
    ]


def test_decimal_shift_error_ranks_above_uniform_increase(spark):
    payments = [
        (str(n), "DOCA", month, 500 if month < 3 else 700)
        for month in (1, 2, 3)
        for n in range(40)
    ]
    payments[-1] = ("39", "DOCA", 3, 70_000)
    payments[45] = ("5", "DOCA", 2, -500)
    scored_df = unusual_payments.score_payments(ledger(spark, payments))
    assert rows(scored_df, "rank_no") == sorted([(rank,) for rank in range(1, 41)] * 3)
    assert rows(
        scored_df.filter("rank_no = 1 AND month(benefit_month) > 1"), "tax_id", "amount"
    ) == [("39", 70_000), ("5", -500)]


def test_injected_anomalies_rank_near_top_of_their_month(spark, sample_tables):
    # Inject synthetic errors by shifting the decimal point in about 1 in 500 payments.
    is_injected = "amount > 0 AND pmod(xxhash64(report_id, row_no), 500) = 0"
    shifted_amount = f"CAST(IF({is_injected}, amount * IF(row_no % 2 = 0, 10, 0.1), amount) AS DECIMAL(24, 6)) AS amount"
    payments_df = Inputs(spark, sample_tables).ledger(
        "row_no", "tax_id", "post", "post_key", "amount"
    )
    scored_df = unusual_payments.score_payments(
        payments_df.selectExpr("* EXCEPT (amount)", shifted_amount)
    )
    injected_df = scored_df.selectExpr(
        "*", "rank_no / count(*) OVER (PARTITION BY benefit_month) AS share"
    ).filter(is_injected)
    assert (
        statistics.mean(
            relative_rank <= 0.05 for (relative_rank,) in rows(injected_df, "share")
        )
        >= 0.9
    )
