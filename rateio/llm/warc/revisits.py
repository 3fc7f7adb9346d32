"""Payload deduplication: duplicate responses become revisit records that refer to the original."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.plans.partitioning import skew_join
from rateio.plans.scratch import materialize

# Standard WARC profile URI for a revisit whose payload is identical to that of the referenced record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def mark_revisits(
    responses: DataFrame, priority_col: str, *, min_bytes: int = 1000
) -> DataFrame:
    """Set `record_type`, `payload_digest`, `refers_to` and `profile`, and null out the payload of each revisit.

    Among records with identical payloads of at least `min_bytes`, the one with the highest (`priority_col`,
    `record_id`) remains a response, as do its exact duplicates. A null payload is treated as empty. Other columns are
    preserved.
    """
    payload = F.coalesce("payload", F.lit(b""))
    hashed = responses.select(
        F.concat(F.lit("sha1:"), F.sha1(payload)).alias("digest"),
        F.octet_length(payload).alias("size"),
        F.struct(F.col(priority_col).alias("priority"), "record_id").alias("claim"),
        F.struct("*").alias("record"),
    )
    originals = (
        hashed.filter(F.col("size") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("claim").alias("original"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    is_revisit = F.col("original") != F.col("claim")
    field_updates = {
        "record_type": F.when(is_revisit, "revisit").otherwise("response"),
        "payload_digest": F.col("digest"),
        "refers_to": F.when(is_revisit, F.col("original.record_id")),
        "profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "payload": F.when(is_revisit, None).otherwise(F.col("record.payload")),
    }
    record = F.col("record")
    for name, value in field_updates.items():
        record = record.withField(name, value)
    joined = skew_join(
        hashed, materialize(originals, "original-payloads"), ["digest"], "left"
    )
    return joined.select(record.alias("record")).select("record.*")


def resolve_revisits(df: DataFrame, *columns: str) -> DataFrame:
    """Join `refers_to` to `record_id` to add `original`, a struct of that record's `columns` (null if unmatched)."""
    referenced_ids = df.select(F.col("refers_to").alias("key")).dropna().distinct()
    originals = df.select(
        F.col("record_id").alias("key"), F.struct(*columns).alias("original")
    )
    originals = originals.dropDuplicates(["key"]).join(
        referenced_ids, "key", "left_semi"
    )
    keyed = df.drop("original").select(
        F.col("refers_to").alias("key"), F.struct("*").alias("row")
    )
    resolved = skew_join(keyed.filter("key IS NOT NULL"), originals, ["key"], "left")
    return resolved.unionByName(
        keyed.filter("key IS NULL"), allowMissingColumns=True
    ).select("row.*", "original")
