"""Edit-distance similarity joins implemented as equi-joins, with no false negatives."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.plans.components import link_to_hubs
from rateio.plans.partitioning import repartition_for_fan_out, skew_join
from rateio.plans.scratch import materialize

CROWDED_BUCKET = 128


def close_pairs(
    probes: DataFrame, targets: DataFrame, max_edits: int, crowded: int = CROWDED_BUCKET
) -> DataFrame:
    """Return all (`probe`, `target`) pairs within `max_edits`, with their `distance`. Both inputs have one column.

    When a target is split into `max_edits + 1` segments, a matching probe contains at least one of them unchanged at
    nearly the same position (Pass-Join; Li, Deng, Wang and Feng, VLDB 2011). Segments therefore act as blocking keys,
    and only strings in the same bucket are compared.

    A common word can produce a hot bucket with more than `crowded` targets. Instead of being compared, its strings
    have the shared segment removed and are split again, since the remainders of matching strings are just as close.
    A probe's `surplus`, its length minus that of its candidate targets, is constant across iterations.
    """
    length_diffs_sql = f"explode(sequence({-max_edits}, {max_edits})) AS surplus"
    probes = repartition_for_fan_out(probes.toDF("probe"), "probe").selectExpr(
        "probe", "probe AS rest", "0L AS bucket", length_diffs_sql
    )
    targets = targets.toDF("target").selectExpr(
        "target", "target AS rest", "0L AS bucket", "0 AS surplus"
    )
    candidates = []
    while True:
        probes = _explode_segments(
            probes, "probe", max_edits, _probe_segment_shifts(max_edits)
        )
        targets = _explode_segments(
            targets,
            "target",
            max_edits,
            [(segment, 0) for segment in range(max_edits + 1)],
        )
        hot_buckets = materialize(
            targets.filter(f"length(rest) > {max_edits}")
            .groupBy("bucket")
            .count()
            .filter(f"count > {crowded}"),
            "crowded",
        )
        sparse_targets = _filter_by_bucket(targets, hot_buckets, "left_anti")
        # Force a sort-merge join: Spark sizes the exploded segments by their compressed source and would broadcast them.
        candidates.append(
            skew_join(probes, sparse_targets.hint("merge"), ["bucket"]).select(
                "probe", "target"
            )
        )
        if hot_buckets.isEmpty():
            break
        probes = materialize(
            _filter_by_bucket(probes, hot_buckets, "left_semi").distinct(), "probes"
        )
        targets = materialize(
            _filter_by_bucket(targets, hot_buckets, "left_semi"), "targets"
        )

    return (
        functools.reduce(DataFrame.union, candidates)
        .withColumn("distance", F.levenshtein("probe", "target", max_edits))
        .filter("distance >= 0")
        .distinct()
    )


def _filter_by_bucket(segments: DataFrame, buckets: DataFrame, how: str) -> DataFrame:
    """Return the segments that are ('left_semi') or are not ('left_anti') in one of `buckets`.

    The join key is a single number, because a broadcast on the two keys of `skew_join` allocates a memory page of up
    to 64 MB regardless of row count. No downstream step is partitioned by the bitwise complement, so a hot bucket can
    still be split.
    """
    return segments.join(
        buckets.selectExpr("~bucket AS complement"), F.expr("~bucket = complement"), how
    )


def _probe_segment_shifts(max_edits: int) -> list[tuple[int, int]]:
    """List the (segment index, shift) pairs to try in a probe, where shift is the offset caused by preceding edits."""
    return [
        (segment, shift)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    ]


def _explode_segments(
    df: DataFrame, text_col: str, max_edits: int, segment_shifts: list[tuple[int, int]]
) -> DataFrame:
    """Emit one row per valid (segment, shift) pair, hashing the segment into `bucket` and removing it from `rest`.

    In any match, some unchanged segment i has at most i edits before it and at most `max_edits - i` after it.
    """
    return (
        df.selectExpr(
            "*",
            f"inline(array({', '.join(f'struct{pair}' for pair in segment_shifts)})) AS (segment, shift)",
        )
        .filter(f"abs(surplus - shift) <= {max_edits} - segment")
        .selectExpr(
            "*",
            "length(rest) - surplus AS size",
            f"CAST(size * segment DIV {max_edits + 1} + shift AS INT) AS start",
            f"CAST(size * (segment + 1) DIV {max_edits + 1} + shift AS INT) AS stop",
        )
        .filter("size >= 0 AND start >= 0 AND stop <= length(rest)")
        .withColumns(
            {
                "bucket": F.expr(
                    "xxhash64(bucket, size, segment, substr(rest, start + 1, stop - start))"
                ),
                "rest": F.expr("left(rest, start) || substr(rest, stop + 1)"),
            }
        )
        .select(text_col, "rest", "bucket", "surplus")
    )


def find_single_edit_links(
    df: DataFrame, text_col: str, is_fixed_col: str
) -> DataFrame:
    """Build edges (`a`, `b`) that connect strings one edit apart, unless `is_fixed_col` is true for both.

    Deletions are found by removing each character in turn. Strings that are equal after removing the same position
    all differ by one substitution, and are connected through a hub rather than pairwise.
    """
    deletion_variants = (
        repartition_for_fan_out(df, text_col)
        .selectExpr(
            text_col, is_fixed_col, f"explode(sequence(1, length({text_col}))) AS place"
        )
        .withColumn("rest", F.expr(f"overlay({text_col}, '', place, 1)"))
    )
    substitutions = link_to_hubs(
        deletion_variants, text_col, ["rest", "place"], can_be_hub=f"NOT {is_fixed_col}"
    )
    deletions = (
        deletion_variants.join(
            df.selectExpr(f"{text_col} AS rest", f"{is_fixed_col} AS rest_is_fixed"),
            "rest",
        )
        .filter(f"NOT ({is_fixed_col} AND rest_is_fixed)")
        .selectExpr("rest AS a", f"{text_col} AS b")
    )
    return substitutions.union(deletions)
