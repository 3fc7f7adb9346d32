"""Queries that support maintenance of the post-to-contract mapping."""

from pyspark.sql import DataFrame, SparkSession

from rateio.jobs.inputs import Inputs
from rateio.operators import posts
from rateio.operators.mapping import parse_mapping_entries


def frequent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that account for a large share of rows, where a mapping error would cost the most."""
    return posts.find_frequent_posts(Inputs(spark, data_dir).post_counts())


def unmapped_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unmapped posts by unbillable amount, with the reason each is unmapped."""
    inputs = Inputs(spark, data_dir)
    ledger_totals = inputs.ledger_totals()
    current_entries = parse_mapping_entries(
        inputs.mappings.sheet(inputs.current_mapping_id)
    )
    return posts.unmapped_backlog(
        ledger_totals, current_entries, inputs.mappings.default_lookups()
    )


def unused_mapping_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mapping entries that no recent report uses, as candidates for removal."""
    inputs = Inputs(spark, data_dir)
    ledger_totals = inputs.ledger_totals()
    return posts.find_unused_keys(inputs.lookup, ledger_totals)


def suggest_post_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unknown posts to registered posts to identify likely misspellings."""
    inputs = Inputs(spark, data_dir)
    return posts.suggest_matches(*inputs.with_lookup(inputs.post_counts))


def post_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each post, registered or not, so they can be fixed together."""
    inputs = Inputs(spark, data_dir)
    return posts.cluster_spellings(*inputs.with_lookup(inputs.post_counts))
