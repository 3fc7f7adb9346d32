"""Test source mixing against a reference water-filling algorithm that uses exact fractions."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from rateio.llm import mixing, recipes
from tests.helpers import rows

SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def compute_expected_targets(
    sizes: dict, weights: dict, budget_share: Fraction, max_epochs: int
) -> dict:
    targets, budget = {}, budget_share * sum(sizes.values())
    while remaining := [source for source in sizes if source not in targets]:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source: max_epochs * sizes[source]
            for source in remaining
            if level * weights[source] > max_epochs * sizes[source]
        }
        targets |= capped or {source: level * weights[source] for source in remaining}
    return targets


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["", "=", "Z", "a", "é", None, None, None]
    records = [
        (doc_id, rng.choice(sources), "w " * rng.randint(0, 60))
        for doc_id in range(600)
    ]
    records += [
        (600, "wordless", None),
        (601, "tiny", "w"),
        (None, "hot", None),
        records[0],
        records[0],
        (0, "a", "w w"),
    ]
    return spark.createDataFrame(records, SCHEMA).selectExpr(
        "*", "1 AS size", "2 AS copies", "3 AS key", "4 AS row"
    )


@pytest.fixture(scope="module")
def plan(corpus):
    return recipes.build_mix_plan(corpus)


def test_targets_match_reference_water_filling(corpus, plan):
    sizes = Counter()
    for row in corpus.collect():
        sizes[row.source] += len((row.text or "").split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes, dict(zip(sorted_sources, [5, 2, 1] * 9)), Fraction(3, 2), 2
    )
    plan_rows = plan.collect()
    assert len(plan_rows) == corpus.count()
    assert {row.source: row.source_size for row in plan_rows} == sizes
    assert all(
        row.target == pytest.approx(float(targets[row.source])) for row in plan_rows
    )


def test_each_source_is_within_half_a_document_of_target(plan):
    plan_rows = plan.collect()
    for source, target in {(row.source, row.target) for row in plan_rows}:
        source_rows = [row for row in plan_rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert all(
        0 <= row.copies <= 2 and row.taken == row.copies * row.size for row in plan_rows
    )


def test_sampling_depends_on_seed_not_partitioning(corpus, plan, with_settings):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert rows(recipes.build_mix_plan(corpus.repartition(5))) == rows(plan)
    sizes_df = mixing.measure_documents(corpus)
    targets_df = plan.select("source", "source_size", "target")
    assert rows(mixing.plan_mix(sizes_df, targets_df.distinct(), seed=1)) != rows(plan)


def test_documents_are_repeated_as_planned(corpus, plan):
    mixed_df = mixing.repeat_documents(corpus, plan)
    expected_copies = Counter()
    for row in plan.collect():
        expected_copies[row.doc_id, row.source] += row.copies
    assert mixed_df.columns == corpus.columns
    assert Counter(rows(mixed_df, "doc_id", "source")) == expected_copies
    assert set(rows(mixed_df)) <= set(rows(corpus))


def test_targets_are_capped_at_max_epochs_and_zero_for_unweighted_sources(spark):
    sizes_df = mixing.measure_documents(
        spark.createDataFrame([(1, "a", "w w"), (2, "b", "w"), (3, "c", "w")], SCHEMA)
    )
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 9), ("absent", 5)], "source STRING, weight INT"
    )
    targets_df = mixing.allocate_targets(
        sizes_df, weights_df, budget_share=10, max_epochs=2.5
    )
    assert rows(targets_df) == [("a", 2, 5), ("b", 1, 2.5), ("c", 1, 0)]


def test_empty_input_returns_no_rows(spark):
    docs_df = spark.createDataFrame([], SCHEMA)
    assert rows(mixing.repeat_documents(docs_df, recipes.build_mix_plan(docs_df))) == []
