"""Maintain mapping coverage by finding frequent, unmapped, unused and misspelled posts."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.functions.money import combined_totals
from rateio.functions.text import text_key, trimmed
from rateio.operators.ledger import with_latest_month
from rateio.operators.mapping import Mappings, build_lookups, parse_mapping_entries
from rateio.operators.summaries import filter_unmapped
from rateio.plans.components import with_components
from rateio.plans.edit_distance import close_pairs, find_single_edit_links
from rateio.plans.ordering import with_row_number
from rateio.plans.partitioning import with_shuffle_hint, skew_join
from rateio.plans.scratch import materialize


def get_most_common_spellings(records: DataFrame) -> DataFrame:
    """Materialize `n_records` and the most common `post` per `post_key`.

    Counting by `post` first means that each distinct spelling is normalized only once.
    """
    spelling_counts = (
        records.groupBy("post").count().withColumn("post_key", text_key("post"))
    )
    agg_exprs = F.expr("sum(count) AS n_records"), F.expr(
        "min(struct(-count, post)).post AS post"
    )
    return materialize(spelling_counts.groupBy("post_key").agg(*agg_exprs), "posts")


def post_counts(records: DataFrame) -> DataFrame:
    """Return the materialized `n_records` per `post_key`."""
    return get_most_common_spellings(records).drop("post")


def find_frequent_posts(counts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the posts with at least `min_share` of all records. Map-side aggregation makes exact counts cheap."""
    return (
        counts.withColumn("total_records", counts.selectExpr("sum(n_records)").scalar())
        .filter(f"n_records >= {min_share} * total_records")
        .withColumnRenamed("n_records", "approx_records")
    )


def unmapped_backlog(
    ledger_totals: DataFrame, current_entries: DataFrame, past_lookups: DataFrame
) -> DataFrame:
    """Rank the unmapped posts across all branches by unbillable amount, with the `cause` of each."""
    backlog = (
        filter_unmapped(ledger_totals)
        .groupBy("post_key")
        .agg(
            *combined_totals(),
            F.expr("count(DISTINCT branch_id) AS n_branches"),
            F.expr("min(benefit_month) AS first_month"),
            F.expr("max(benefit_month) AS last_month"),
        )
    )
    known_keys = (
        current_entries.selectExpr("post_key", "true AS is_listed")
        .union(past_lookups.selectExpr("post_key", "false"))
        .groupBy("post_key")
        .agg(F.expr("bool_or(is_listed) AS is_listed"))
    )
    cause_sql = """CASE WHEN post_key = '' THEN 'blank'
                    WHEN is_listed THEN 'listed'
                    WHEN NOT is_listed THEN 'dropped'
                    ELSE 'unknown' END AS cause"""
    backlog_with_cause = backlog.join(known_keys, "post_key", "left").selectExpr(
        "post_key",
        cause_sql,
        "n_records",
        "n_branches",
        "total_amount",
        "first_month",
        "last_month",
    )
    return with_row_number(
        backlog_with_cause,
        "priority_no",
        keys=[],
        order=[F.desc("total_amount"), "post_key"],
    )


def find_unused_keys(
    lookup: DataFrame, ledger_totals: DataFrame, recent_months: int = 3
) -> DataFrame:
    """Return the mapping keys unused in the ledger's last `recent_months` and whether their contract is still used."""
    last_used = ledger_totals.groupBy("post_key").agg(
        F.expr("max(benefit_month) AS last_used_month")
    )
    key_usage = with_latest_month(
        lookup.join(last_used, "post_key", "left"), ledger_totals
    ).withColumn(
        "is_used",
        F.expr(
            f"(last_used_month > add_months(latest_month, -{recent_months})) IS TRUE"
        ),
    )
    contract_usage = key_usage.groupBy("contract").agg(
        F.expr("bool_or(is_used) AS contract_in_use")
    )
    unused_keys = skew_join(
        key_usage.filter("NOT is_used"), contract_usage, ["contract"]
    )
    return unused_keys.select(
        "post_key", "contract", "last_used_month", "contract_in_use"
    )


def suggest_matches(
    counts: DataFrame, lookup: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Fuzzy-match each unregistered post to the nearest registered one within `max_distance` edits, and count ties.

    Most misspellings are one edit away, and the search cost grows steeply with edit distance. The threshold is
    therefore raised one step at a time, and only for posts that are still unmatched.
    """
    unregistered = materialize(
        _filter_unregistered_posts(counts.select("post_key", "n_records"), lookup),
        "unknown",
    )
    unmatched = unregistered.select("post_key")
    match_dfs = []
    for distance in range(1, max_distance + 1):
        if match_dfs:
            unmatched = materialize(
                unmatched.join(
                    with_shuffle_hint(match_dfs[-1]), "post_key", "left_anti"
                ),
                "unmatched",
            )
        pairs = close_pairs(
            unmatched, lookup.select("post_key"), distance
        ).withColumnRenamed("probe", "post_key")
        agg_exprs = F.expr("min(target) AS suggested_key"), F.expr("count(*) AS n_tied")
        match_dfs.append(
            materialize(
                pairs.groupBy("post_key", "distance").agg(*agg_exprs), "matches"
            )
        )
    contracts = lookup.selectExpr(
        "post_key AS suggested_key", "contract AS suggested_contract"
    )
    matches = skew_join(
        functools.reduce(DataFrame.union, match_dfs),
        with_shuffle_hint(contracts),
        ["suggested_key"],
    )
    return unregistered.join(with_shuffle_hint(matches), "post_key", "left").selectExpr(
        "post_key",
        "n_records",
        "suggested_key",
        "suggested_contract",
        "distance",
        "coalesce(n_tied, 0) AS n_tied",
    )


def _filter_unregistered_posts(posts: DataFrame, lookup: DataFrame) -> DataFrame:
    return posts.filter("post_key != ''").join(
        with_shuffle_hint(lookup), "post_key", "left_anti"
    )


def build_draft_entries(
    spellings: DataFrame, lookup: DataFrame, mappings: Mappings, current_id: int
) -> DataFrame:
    """Materialize a draft of the next mapping, with a `post`, `contract` and `source` per registered or used key.

    An unregistered post gets its most recent contract ('history'), falling back to the contract of its unique nearest
    registered post ('spelling'), or to null ('open').
    """
    entries = parse_mapping_entries(mappings.sheet(current_id))
    current_entries = entries.join(
        with_shuffle_hint(build_lookups(entries)), "row_no", "left_semi"
    ).select(
        "post_key",
        trimmed("post").alias("post"),
        "contract",
        F.lit("current").alias("source"),
    )
    past_contracts = (
        mappings.lookups()
        .join(F.broadcast(mappings.defaults()), "mapping_id")
        .groupBy("post_key")
        .agg(F.expr("max_by(contract, (saved_at, mapping_id)) AS past_contract"))
    )
    new_posts = materialize(
        _filter_unregistered_posts(spellings, lookup).join(
            with_shuffle_hint(past_contracts), "post_key", "left"
        ),
        "new_posts",
    )
    matches = suggest_matches(new_posts.filter("past_contract IS NULL"), lookup).filter(
        "n_tied = 1"
    )
    new_entries = new_posts.join(
        with_shuffle_hint(matches.select("post_key", "suggested_contract")),
        "post_key",
        "left",
    ).selectExpr(
        "post_key",
        "post",
        "coalesce(past_contract, suggested_contract) AS contract",
        """CASE WHEN past_contract IS NOT NULL THEN 'history'
                WHEN suggested_contract IS NOT NULL THEN 'spelling'
                ELSE 'open' END AS source""",
    )
    return materialize(current_entries.unionByName(new_entries), "draft")


def cluster_spellings(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cluster posts into connected components of single-edit links. Two registered posts are never linked directly."""
    posts = (
        counts.filter("post_key != ''")
        .join(lookup, "post_key", "left")
        .selectExpr("post_key", "n_records", "contract IS NOT NULL AS is_registered")
    )
    members = with_components(
        posts, "post_key", find_single_edit_links(posts, "post_key", "is_registered")
    )
    clusters = members.groupBy("component").agg(
        F.expr("min(struct(-n_records, post_key)).post_key AS cluster_key"),
        F.expr("count(*) AS cluster_size"),
        F.expr("count_if(is_registered) AS n_registered"),
    )
    clustered = skew_join(members, clusters, ["component"])
    return clustered.select(
        "post_key", "cluster_key", "cluster_size", "n_registered", "n_records"
    )
