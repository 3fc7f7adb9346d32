"""Cluster near-duplicate documents with min-max hash LSH, verifying every edge against the full shingle sets.

Identical sets are first deduplicated into one node. Within each LSH bucket, nodes are compared with the most
representative one, which resolves a cluster of copies in linear time. Buckets that still span several connected
components are then searched for cross-component edges, so the result matches an all-pairs comparison within buckets.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateio.llm.arrays import to_binary_array, to_list_array
from rateio.llm.min_max_hash import (
    Similarity,
    compute_band_keys,
    compute_set_digests,
    build_shingle_sets,
)
from rateio.llm.steps import materialize_step
from rateio.llm.texts import TextBatch, Tokens, make_text_udf, with_struct_fields
from rateio.plans.components import with_components
from rateio.plans.partitioning import skew_join
from rateio.plans.scratch import materialize

# Buckets with more nodes than this use prefix filtering instead of a self-join. This only affects performance.
CROWDED_BUCKET = 8


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (smallest id in its connected component) and `kept` flag.

    Texts that are null or have no words never match. Duplicate rows produce duplicate results, non-null ids take
    precedence over null ids, and other columns are ignored.
    """
    return materialize_step(_components, docs, similarity).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component, with all its columns. Duplicate rows are kept once."""
    kept_keys = (
        materialize_step(_components, docs, similarity)
        .filter("kept")
        .select(F.struct("doc_id", "text_hash").alias("key"))
    )
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    unique_docs = docs.select(
        join_key.alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return unique_docs.join(kept_keys.distinct(), "key", "left_semi").select("row.*")


def _components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    sketches = materialize(_compute_sketches(docs, similarity), "sketches")
    # Assign node ids in order of set size, so a node with a lower id never has the larger set.
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("n_shingles", "digest", "buckets")
        .agg(F.min("doc_id").alias("doc_id"))
        .orderBy("n_shingles", "digest")
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    members = materialize(_find_shared_buckets(nodes), "bucket-members")
    candidate_nodes = nodes.join(members.select("node").distinct(), "node", "left_semi")
    sets = materialize(
        _load_shingle_sets(docs, candidate_nodes, similarity), "shingle-sets"
    )

    hub_edges = _verify_pairs(
        members.selectExpr("hub AS a", "node AS b").filter("a != b"), sets, similarity
    )
    components = materialize(
        with_components(sets.select("node"), "node", hub_edges), "groups"
    )
    cross_edges = _verify_pairs(
        _find_cross_group_pairs(members, components, sets, similarity), sets, similarity
    )
    components = with_components(
        components.withColumnRenamed("component", "group"),
        "group",
        _contract_edges(cross_edges, components),
    )

    labeled_nodes = nodes.join(components, "node", "left").select(
        "digest", "doc_id", F.coalesce("component", "node").alias("component")
    )
    min_doc_ids = labeled_nodes.groupBy("component").agg(
        F.min("doc_id").alias("first_id")
    )
    ids_by_digest = skew_join(labeled_nodes, min_doc_ids, ["component"]).select(
        "digest", "first_id"
    )
    component_id = F.coalesce("first_id", "doc_id")
    return skew_join(sketches, ids_by_digest, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_hash",
    )


def _compute_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batch(batch: TextBatch) -> tuple:
        sets = build_shingle_sets(batch, similarity.shingle_words)
        keys = compute_band_keys(sets, similarity).ravel().view(np.int64)
        return (
            sets.counts,
            _binary_digests(sets),
            to_list_array(keys, similarity.n_bands * np.arange(len(batch) + 1)),
        )

    sketch_udf = make_text_udf(
        docs.sparkSession,
        sketch_batch,
        "n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>",
    )
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return with_struct_fields(texts, sketch_udf("text")).drop("text")


def _load_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the `shingles` of each given node, computed from one of its documents."""

    def shingle_batch(batch: TextBatch) -> tuple:
        sets = build_shingle_sets(batch, similarity.shingle_words)
        return _binary_digests(sets), to_list_array(
            sets.hashes.view(np.int64), sets.offsets
        )

    join_key = F.struct("doc_id").alias("doc")
    texts = skew_join(
        docs.select(join_key, "text"), nodes.select(join_key, "node", "digest"), ["doc"]
    )
    shingle_udf = make_text_udf(
        docs.sparkSession, shingle_batch, "own_digest BINARY, shingles ARRAY<BIGINT>"
    )
    return (
        with_struct_fields(texts, shingle_udf("text"))
        .filter("own_digest = digest")
        .select("node", "shingles")
        .distinct()
    )


def _binary_digests(sets: Tokens):
    return to_binary_array(
        compute_set_digests(sets).ravel(), 2 * np.arange(len(sets.offsets))
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per `node` in each multi-node `bucket`, with the bucket's `size` and `hub`.

    The hub is the node with the largest total size across its shared buckets. This tends to be the original text,
    and its copies are usually more similar to it than to each other.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = materialize(
        skew_join(members, bucket_sizes, ["bucket"]), "shared-buckets"
    )
    scored_members = members.withColumn(
        "company", F.sum("size").over(Window.partitionBy("node"))
    )
    hubs = scored_members.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("hub")
    )
    return skew_join(members, hubs, ["bucket"])


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the node pairs (`a`, `b`) whose exact Jaccard similarity meets the threshold."""
    pairs = pairs.select("a", "b").distinct()
    for side in "ab":
        pairs = skew_join(
            pairs,
            sets.select(
                F.col("node").alias(side), F.col("shingles").alias(f"{side}_set")
            ),
            [side],
        )
    n_common = F.size(F.array_intersect("a_set", "b_set")).cast("long")
    n_total = F.size("a_set") + F.size("b_set")
    is_similar = (
        100 + similarity.percent
    ) * n_common >= similarity.percent * n_total.cast("long")
    return pairs.filter(is_similar).select("a", "b")


def _contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their component ids."""
    for side in "ab":
        joined = skew_join(edges, components.withColumnRenamed("node", side), [side])
        edges = joined.drop(side).withColumnRenamed("component", side)
    return edges


def _find_cross_group_pairs(
    members: DataFrame, components: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a superset of the similar pairs that share a bucket but are still in different components."""
    non_hubs = members.filter("node != hub").join(components, "node")
    mixed_buckets = (
        non_hubs.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("is_mixed"))
        .filter("is_mixed")
    )
    unresolved = materialize(
        skew_join(non_hubs, mixed_buckets, ["bucket"], "left_semi"), "unsettled"
    )

    small_bucket_nodes = unresolved.filter(F.col("size") <= CROWDED_BUCKET)
    left, right = (
        small_bucket_nodes.selectExpr(
            "bucket", f"node AS {side}", f"component AS {side}_group"
        )
        for side in "ab"
    )
    small_bucket_pairs = (
        left.join(right, "bucket")
        .filter("a < b AND a_group != b_group")
        .select("a", "b")
    )
    large_bucket_nodes = (
        unresolved.filter(F.col("size") > CROWDED_BUCKET)
        .select("node", "component")
        .distinct()
    )
    return small_bucket_pairs.unionByName(
        _prefix_filter_pairs(sets.join(large_bucket_nodes, "node"), similarity.percent)
    )


def _prefix_filter_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return cross-component pairs that pass the prefix and positional filters (Xiao et al., WWW 2008).

    With all sets in the same order, rarest shingle first, the overlap of two sets is bounded by the number of shingles
    remaining in either from their first common shingle onward. This gives a maximum partner size, `room`, which prunes
    pairs that share only boilerplate. For each shingle, components are matched before their nodes to avoid joining a
    component with itself.
    """
    postings = sets.select(
        "node",
        "component",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    n_remaining = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("count"), "shingle"))
        .cast("long")
    )
    prefixes = materialize(
        skew_join(postings, shared_shingles, ["shingle"])
        .withColumn("n_left", n_remaining)
        .filter(100 * F.col("n_left") >= percent * F.col("size"))
        .select(
            "shingle",
            "component",
            "node",
            "size",
            _max_partner_size(percent).alias("room"),
        ),
        "prefixes",
    )
    smaller = prefixes.filter("room >= size")
    larger = prefixes.selectExpr(
        "shingle",
        "component AS b_group",
        "node AS b",
        "size AS b_size",
        "room AS b_room",
    )
    component_bounds = smaller.groupBy("shingle", "component").agg(
        F.min("node").alias("node"),
        F.min("size").alias("size"),
        F.max("room").alias("room"),
    )
    is_candidate = (
        "component != b_group AND node < b AND b_size <= room AND size <= b_room"
    )
    candidates = (
        skew_join(larger, component_bounds, ["shingle"])
        .filter(is_candidate)
        .drop("node", "size", "room")
    )
    return (
        skew_join(candidates, smaller, ["shingle", "component"])
        .filter(is_candidate)
        .selectExpr("node AS a", "b")
    )


def _max_partner_size(percent: int) -> Column:
    return F.floor(F.col("n_left") * (100 + percent) / percent) - F.col("size")
