"""Tests for sketch estimates and audit sampling, compared with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from rateio.operators import audits, sketches
from rateio.queries import people, spend
from tests.helpers import rows, run_sql


@pytest.fixture(params=["awkward_tables", "sample_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_ledger(spark):
    """Return a single-contract ledger with 150,000 records for 60,000 people over three months."""
    return spark.range(150_000).selectExpr(
        "1L AS report_id",
        "id AS row_no",
        "'A' AS contract",
        "make_date(2025, 1 + id DIV 50000, 1) AS benefit_month",
        "CAST(id % 60000 AS STRING) AS tax_id",
        "CAST(id + 1 AS DECIMAL(24, 6)) AS amount",
    )


def test_people_per_contract(spark, data_dir):
    query = """SELECT contract, coalesce(benefit_year::VARCHAR, 'all'), count(*), count(DISTINCT tax_id)
               FROM result WHERE tax_id != '' GROUP BY contract, ROLLUP (benefit_year)"""
    exact = sorted(run_sql(data_dir, "ledger", query).fetchall())
    approx = rows(people.approx_people_per_contract(spark, data_dir))
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert all(
        abs(estimate[3] - expected[3]) <= max(2, 0.05 * expected[3])
        for estimate, expected in zip(approx, exact)
    )


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = "SELECT contract, benefit_year, list(amount ORDER BY amount) FROM result WHERE amount > 0 GROUP BY ALL"
    exact = sorted(run_sql(data_dir, "ledger", query).fetchall())
    approx = rows(spend.approx_amount_quantiles(spark, data_dir))
    assert [row[:3] for row in approx] == [
        (contract, year, len(amounts)) for contract, year, amounts in exact
    ]
    for (_, _, n, *estimates), (_, _, amounts) in zip(approx, exact):
        assert estimates == sorted(estimates)
        for percentile, estimate in zip(sketches.PERCENTILES, estimates):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(
                abs(rank - percentile * n / 100) <= 0.005 * n + 1 for rank in ranks
            )


def test_sketches_stay_compact_and_accurate_on_large_group(large_ledger):
    monthly_sketches = sketches.build_people_sketches(large_ledger)
    assert all(len(row.people) < 10_000 for row in monthly_sketches.collect())
    assert [
        row.approx_people
        for row in sketches.estimate_distinct_people(monthly_sketches).collect()
    ] == pytest.approx([60_000] * 2, rel=0.05)
    (quantiles,) = rows(
        sketches.estimate_amount_quantiles(large_ledger), "p10", "p50", "p90", "p99"
    )
    assert list(map(float, quantiles)) == pytest.approx(
        [15_000, 75_000, 135_000, 148_500], abs=750
    )


def test_audit_sample_selects_two_percent_of_each_stratum(spark, data_dir):
    strata = defaultdict(set)
    samples = defaultdict(list)
    query = (
        "SELECT contract, benefit_month, report_id, row_no, tax_id, amount FROM result"
    )
    for row in run_sql(data_dir, "ledger", query).fetchall():
        strata[row[:2]].add(row[2:])
    for row in rows(spend.audit_sample(spark, data_dir)):
        samples[row[:2]].append(row[2:])

    assert samples.keys() == strata.keys()
    for stratum, sample in samples.items():
        size = len(strata[stratum])
        assert [record[:2] for record in sample] == [
            (i + 1, size) for i in range(math.ceil(size / 50))
        ]
        assert len({record[2:] for record in sample} & strata[stratum]) == len(sample)


def test_audit_sample_is_uniform_and_independent_of_partitioning(large_ledger):
    sample = rows(audits.audit_sample(large_ledger), "row_no", "draw_no")
    assert sample == rows(
        audits.audit_sample(large_ledger.repartition(3)), "row_no", "draw_no"
    )
    decile_counts = [
        sum(row_no % 50_000 // 5_000 == decile for row_no, _ in sample)
        for decile in range(10)
    ]
    assert decile_counts == pytest.approx([300] * 10, rel=0.2)
