"""Tests for model shuffle behavior, with automatic broadcast joins disabled to simulate large tables."""

import re

import pytest

from rateio.models import missing_amounts, unusual_payments
from rateio.plans.ordering import with_row_number
from tests.helpers import final_plan, rows


@pytest.fixture
def ledger(spark, with_settings):
    """Return payments with gaps, ties, duplicates, missing tax IDs and one hot tax ID covering a third of the rows."""
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return spark.range(900).selectExpr(
        "id DIV 100 AS report_id",
        "id AS row_no",
        "CASE WHEN id % 3 = 0 THEN '0' WHEN id % 20 = 1 THEN '' ELSE string(pmod(hash(id), 90)) END AS tax_id",
        "'P' || pmod(hash(id, 1), 4) AS post",
        "post AS post_key",
        "'A' AS contract",
        "make_date(2025, 1 + pmod(hash(id, 2), 7), 1) AS benefit_month",
        "CAST(100 * pmod(hash(id, 3), 5) AS DECIMAL(24, 6)) AS amount",
    )


def test_known_amounts_are_preaggregated_before_peer_grouping(ledger, written_frames):
    missing_amounts.impute_missing_amounts(ledger)
    plan = final_plan(written_frames[0])
    assert re.search(r"LeftSemi.*partial_count.*Generate stack", plan, re.DOTALL)


def test_scores_are_independent_of_skew_threshold(ledger):
    joined, mixed, windowed = (
        rows(unusual_payments.score_payments(ledger, threshold))
        for threshold in (0, 7, 900)
    )
    assert len(joined) == 900
    assert joined == mixed == windowed


def test_row_numbering_does_not_reshuffle_sorted_materialized_rows(spark):
    numbered_df = with_row_number(
        spark.range(100).selectExpr("id % 2 AS key", "id"),
        "n",
        keys=["key"],
        order=["id"],
    )
    assert rows(numbered_df, "id", "n") == [(n, n // 2 + 1) for n in range(100)]
    assert "hashpartitioning" not in final_plan(numbered_df)
