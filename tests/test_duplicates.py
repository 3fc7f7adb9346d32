"""Test near-duplicate report detection against a brute-force pairwise comparison."""

import random
from decimal import Decimal
from itertools import combinations

import pytest

from rateio.operators.duplicates import find_similar_report_pairs
from tests.helpers import rows


@pytest.mark.parametrize("slice_size", [2, 4096])
def test_finds_all_pairs_at_or_above_jaccard_threshold(spark, monkeypatch, slice_size):
    monkeypatch.setattr("rateio.operators.duplicates._SLICE", slice_size)
    rng = random.Random(5)
    reports = [set(rng.sample(range(12), rng.randint(1, 12))) for _ in range(120)]
    records = [
        (report_id, str(tax_id), Decimal(1))
        for report_id, tax_ids in enumerate(reports)
        for tax_id in tax_ids
    ]
    pairs_df = find_similar_report_pairs(
        spark.createDataFrame(
            records * 2, "report_id LONG, tax_id STRING, amount DECIMAL(24, 6)"
        )
    )
    assert rows(pairs_df) == [
        (id_a, id_b, len(a & b), len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(enumerate(reports), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
