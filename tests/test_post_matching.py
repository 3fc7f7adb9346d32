"""Tests for fuzzy post matching, which must keep the many segments generated per post on the executors."""

import re
from itertools import product

import pytest

from rateio.operators import posts
from rateio.plans.edit_distance import close_pairs
from rateio.queries.mapping import draft_mapping_workbook
from rateio.queries.posts import suggest_post_matches
from tests.helpers import assert_matches_sql, final_plan, rows

SMALL_BROADCAST = 2 << 20


@pytest.fixture
def searches(monkeypatch) -> list:
    """Capture the DataFrame returned by each `posts.close_pairs` call during the test."""
    results = []
    monkeypatch.setattr(
        posts,
        "close_pairs",
        lambda *args: results.append(close_pairs(*args)) or results[-1],
    )
    return results


def find_levenshtein_joins(pairs_df) -> list[str]:
    return re.findall(r"(\w+Join)\b.*levenshtein", final_plan(pairs_df))


def measure_broadcast_sizes(dfs: list) -> list[int]:
    """Execute the DataFrames and return the in-memory size of each broadcast, in bytes."""
    sizes, nodes = [], []
    for df in dfs:
        df.collect()
        nodes.append(df._jdf.queryExecution().executedPlan())
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "BroadcastExchange":
            sizes.append(node.metrics().apply("dataSize").value())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += map(node.children().apply, range(node.children().size()))
    return sizes


def test_suggestions_do_not_broadcast_post_segments(spark, awkward_tables, searches):
    assert assert_matches_sql(
        suggest_post_matches(spark, awkward_tables),
        awkward_tables,
        "suggest_post_matches",
    )
    assert find_levenshtein_joins(searches[0]) == ["SortMergeJoin"]


def test_draft_mapping_does_not_broadcast_post_segments(
    spark, awkward_tables, searches
):
    assert assert_matches_sql(
        draft_mapping_workbook(spark, awkward_tables),
        awkward_tables,
        "draft_mapping_workbook",
    )
    assert {
        join for pairs_df in searches for join in find_levenshtein_joins(pairs_df)
    } == {"SortMergeJoin"}


def test_draft_mapping_does_not_broadcast_post_tables(
    spark, awkward_tables, written_frames, monkeypatch
):
    df_class, captured_dfs = type(spark.range(0)), []
    original_first = df_class.first
    monkeypatch.setattr(
        df_class, "first", lambda df: captured_dfs.append(df) or original_first(df)
    )
    draft_mapping_workbook(spark, awkward_tables)
    plans = "".join(map(final_plan, written_frames + captured_dfs))
    assert set(
        re.findall(r"(\w+Join) \[(?:post_key|suggested_key|row_no)#", plans)
    ) == {"SortMergeJoin"}


def test_splitting_skewed_buckets_uses_only_small_broadcasts(spark, written_frames):
    targets = [
        f"PORTARIA CENTRAL {''.join(letters)}" for letters in product("ABC", repeat=3)
    ]
    probe = "PORTARIA CENTRAL ABX"
    pairs_df = close_pairs(
        spark.createDataFrame([probe], "string"),
        spark.createDataFrame(targets, "string"),
        1,
        crowded=4,
    )
    assert rows(pairs_df) == [
        (probe, f"PORTARIA CENTRAL AB{letter}", 1) for letter in "ABC"
    ]
    assert (
        0 < max(measure_broadcast_sizes([*written_frames, pairs_df])) < SMALL_BROADCAST
    )


def test_draft_mapping_uses_only_small_broadcasts_except_for_outline(
    spark, awkward_tables, written_frames
):
    draft_df = draft_mapping_workbook(spark, awkward_tables)
    *other_sizes, _ = sorted(measure_broadcast_sizes([*written_frames, draft_df]))
    assert 0 < max(other_sizes) < SMALL_BROADCAST
