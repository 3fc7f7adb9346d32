"""Tests for the shared query plan utilities, compared with brute-force implementations."""

import functools
import random
from collections import defaultdict
from itertools import combinations, pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rateio import storage
from rateio.plans.components import with_components
from rateio.plans.concurrency import run_concurrently
from rateio.plans.edit_distance import close_pairs, find_single_edit_links
from rateio.plans.medians import compute_lower_medians
from rateio.plans.ordering import with_row_number, with_previous_value
from rateio.plans.scratch import materialize, scratch_path, scratch_scope
from tests.helpers import rows


@functools.cache
def distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return set(components.values())


def random_texts(seed: int, count: int, prefix: str = "") -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            prefix + "".join(rng.choices("AB ", k=rng.randint(1, 8)))
            for _ in range(count)
        }
    )


def test_previous_value_carries_across_chunks_but_not_groups(spark):
    values = {("a", 3): "x", ("a", 4): "y", ("a", 35): "z", ("b", 20): "w"}
    data = [
        (group, n // 10, n, values.get((group, n))) for group in "ab" for n in range(50)
    ]
    df = spark.createDataFrame(data, "key STRING, piece INT, n INT, mark STRING")
    result_df = with_previous_value(
        df, "mark", "before", keys=["key"], piece="piece", order=["n"]
    )
    assert rows(result_df, "key", "n", "before") == [
        (
            group,
            n,
            next(
                (values[group, m] for m in reversed(range(n)) if (group, m) in values),
                None,
            ),
        )
        for group, _, n, _ in data
    ]


def test_row_numbers_and_medians_are_correct_when_group_spans_partitions(
    spark, with_settings
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    values = {
        "hot": [rng.randrange(500) for _ in range(2000)],
        "one": [7],
        "even": [1, 2, 3, 4],
    }
    data = [
        (key, value, tag)
        for key, group in values.items()
        for tag, value in enumerate(group)
    ]
    df = spark.createDataFrame(data, "key STRING, value INT, tag INT")

    numbered_df = with_row_number(df, "n", keys=["key"], order=[F.desc("value"), "tag"])
    assert rows(numbered_df, "key", "n", "value") == sorted(
        (key, n, value)
        for key, group in values.items()
        for n, value in enumerate(sorted(group, reverse=True), 1)
    )
    assert rows(compute_lower_medians(df, "value", ["key"])) == sorted(
        (key, len(group), sorted(group)[(len(group) - 1) // 2])
        for key, group in values.items()
    )


def test_connected_components_of_long_path_star_cycle_and_isolated_nodes(spark):
    edges = [
        *pairwise(range(300)),
        *((450, leaf) for leaf in range(400, 500)),
        (600, 601),
        (601, 602),
        (602, 600),
    ]
    labelled_df = with_components(
        spark.range(610), "id", spark.createDataFrame(edges, "a LONG, b LONG")
    )
    nodes_by_component = defaultdict(set)
    for node, component in rows(labelled_df, "id", "component"):
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(range(610), edges)


@pytest.mark.parametrize(("edits", "crowded"), [(3, 1000), (3, 20), (1, 2)])
def test_close_pairs_matches_brute_force_regardless_of_bucket_splits(
    spark, edits, crowded
):
    probes, targets = (
        random_texts(seed, 40) + random_texts(seed, 40, "PORTARIA ") for seed in (1, 2)
    )
    pairs_df = close_pairs(
        spark.createDataFrame(probes, "string"),
        spark.createDataFrame(targets, "string"),
        edits,
        crowded,
    )
    expected = [
        (a, b, distance(a, b))
        for a in probes
        for b in targets
        if distance(a, b) <= edits
    ]
    assert rows(pairs_df) == sorted(expected)


def test_single_edit_links_yield_same_components_as_all_pairs(spark):
    texts = random_texts(3, 150)
    fixed = set(random.Random(4).sample(texts, 60))
    df = spark.createDataFrame(
        [(text, text in fixed) for text in texts], "text STRING, fixed BOOLEAN"
    )
    all_pairs = [
        pair
        for pair in combinations(texts, 2)
        if distance(*pair) == 1 and not fixed.issuperset(pair)
    ]
    assert find_connected_components(
        texts, rows(find_single_edit_links(df, "text", "fixed"))
    ) == find_connected_components(texts, all_pairs)


def test_scratch_path_is_under_checkpoint_dir(spark):
    path = scratch_path(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(storage.qualify_path(spark, checkpoint_dir))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "inside")
        )
        assert scoped_df.count() == 3
    assert [storage.file_size(path) for path in scoped_df.inputFiles()[:1]] == [None]
    assert unscoped_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "test")


def test_failure_cancels_other_concurrent_jobs(spark):
    long_running_df = spark.range(10**15, numPartitions=1).filter("xxhash64(id) = 0")
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, long_running_df.count, lambda: 1 / 0)
