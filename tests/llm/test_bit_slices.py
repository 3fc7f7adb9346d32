"""Test top-k search on a bit-sliced index against a brute-force reference."""

import math
import random

import pytest

from rateio.llm.bit_slices import build_index, quantise, search
from tests.helpers import rows

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def run_index_search(
    spark, records: list[tuple], k: int, block_rows: int = 4096
) -> list[tuple]:
    vectors_df = quantise(
        spark.createDataFrame(records, SCHEMA)
        .coalesce(2)
        .selectExpr("*", "1 AS vector", "2 AS score")
    )
    return rows(
        search(
            build_index(vectors_df, block_rows),
            vectors_df.filter("vec_id % 10 = 0"),
            k,
            group_values=100,
        )
    )


def brute_force_top_k(records: list[tuple], k: int) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in embedding])
        for vec_id, embedding in records
    ]
    results = []
    for query_id, query in {
        vec_id: vector for vec_id, vector in sorted(vectors) if vec_id % 10 == 0
    }.items():
        scores = [
            (-sum(map(int.__mul__, query, candidate)), vec_id)
            for vec_id, candidate in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(("k", "block_rows"), [(10, 4096), (3, 65), (1, 7)])
def test_scores_and_ties_match_brute_force(spark, k, block_rows):
    rng = random.Random(k)
    embeddings = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(150)]
    embeddings += [
        [rng.choice([-1, 0, 1]) / 1024 for _ in range(12)] for _ in range(60)
    ] + [[0.25] * 12] * 100
    records = list(zip(rng.sample(range(-50, 400), len(embeddings)), embeddings))
    assert run_index_search(spark, records, k, block_rows) == brute_force_top_k(
        records, k
    )


def test_large_query_batch_retains_top_k_across_blocks(spark):
    rng = random.Random(0)
    records = [
        (10 * i, [rng.randint(-3, 3) / 1024 for _ in range(3)]) for i in range(300)
    ]
    vectors_df = quantise(spark.createDataFrame(records, SCHEMA).coalesce(1))
    assert rows(
        search(build_index(vectors_df, block_rows=6), vectors_df, 4)
    ) == brute_force_top_k(records, 4)


def test_handles_edge_cases_and_skips_invalid_vectors(spark):
    valid = [
        (0, [0.0, 0.0]),
        (10, []),
        (20, [1e6, -2e6, 3.0]),
        (1, [-1e6]),
        (2, [1.0, 2e6]),
        (2, [1.0, 2e6]),
    ]
    valid += [(30, [0.5]), (30, [0.5])]
    invalid = [
        (40, None),
        (50, [None, 1.0]),
        (60, [math.nan]),
        (70, [-math.inf]),
        (80, [1e300]),
        (None, [1.0]),
    ]
    for block_rows in (1, 64):
        assert run_index_search(
            spark, valid + invalid, 10, block_rows
        ) == brute_force_top_k(valid, 10)


@pytest.mark.parametrize("table", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, table):
    assert run_index_search(spark, table, 10) == []
