"""Group the records of each fetch into a capture, across archive files, using their WARC-Concurrent-To headers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateio.plans.components import with_components
from rateio.plans.partitioning import skew_join
from rateio.plans.scratch import materialize

# Record types that represent fetched content.
RESPONSE_TYPES = ("response", "revisit", "resource")


def assemble_captures(records: DataFrame, *, part_records: int = 256) -> DataFrame:
    """Return one row per capture: `capture_id`, `part`, `response`, and `requests` and `metadata` sorted by id.

    Records are nested with all their columns, so drop unneeded payloads first. The input is scanned only once.

    Links are undirected and are followed transitively through requests, metadata and missing records. Each response
    defines a capture with the same id. Records linked to several responses are assigned to the smallest response id;
    those linked to none form a capture without a response, identified by their own smallest id. Other record types are
    dropped. Records are deduplicated by id, and a missing id is replaced with a content hash. To bound row size, a
    capture with more than `part_records` records is split into additional rows with `part` above 0.
    """
    record_type = F.lower("record_type")
    role = F.when(record_type.isin(*RESPONSE_TYPES), "response").when(
        record_type.isin("request", "metadata"), record_type
    )
    record_id = F.coalesce(
        "record_id", F.concat(F.lit("sha1:"), F.sha1(F.to_json(F.struct("*"))))
    )
    nodes = records.select(
        record_id.alias("id"), role.alias("role"), F.struct("*").alias("record")
    )
    nodes = materialize(
        nodes.filter("role IS NOT NULL").dropDuplicates(["id"]), "records"
    )

    responses = nodes.filter("role = 'response'").withColumns(
        {"capture_id": F.col("id"), "part": F.lit(0)}
    )
    non_responses = nodes.filter("role != 'response'").join(
        _assign_parts(_resolve_capture_ids(nodes), part_records), "id"
    )
    members = F.collect_list(F.struct("id", "role", "record"))
    sorted_members = F.array_sort(
        members, lambda a, b: (a.id > b.id).cast("int") - (a.id < b.id).cast("int")
    )

    def filter_by_role(role_name: str) -> Column:
        return F.filter("members", lambda member: member.role == role_name)["record"]

    return (
        responses.unionByName(non_responses)
        .groupBy("capture_id", "part")
        .agg(sorted_members.alias("members"))
        .select(
            "capture_id",
            "part",
            F.get(filter_by_role("response"), 0).alias("response"),
            filter_by_role("request").alias("requests"),
            filter_by_role("metadata").alias("metadata"),
        )
    )


def _resolve_capture_ids(nodes: DataFrame) -> DataFrame:
    """Map the `id` of every request and metadata record to its `capture_id`."""
    is_response = F.col("role") == "response"
    edges = nodes.select(
        F.col("id").alias("a"),
        is_response.alias("from_response"),
        F.explode("record.concurrent_to").alias("b"),
    )
    targets = nodes.filter(is_response).select(
        F.col("id").alias("b"), F.lit(True).alias("to_response")
    )
    edges = materialize(
        skew_join(edges.dropna(), targets, ["b"], "left").fillna(
            {"to_response": False}
        ),
        "links",
    )

    response_edges = edges.filter("from_response != to_response").selectExpr(
        "IF(to_response, a, b) AS node", "IF(to_response, b, a) AS response"
    )
    non_responses = nodes.filter(~is_response).selectExpr("id AS node", "id")
    non_response_edges = edges.filter("NOT from_response AND NOT to_response")
    components = with_components(
        non_responses.unionByName(response_edges, allowMissingColumns=True),
        "node",
        non_response_edges,
    )
    captures = components.groupBy("component").agg(
        F.coalesce(F.min("response"), F.min("id")).alias("capture_id")
    )
    resolved = skew_join(components.filter("id IS NOT NULL"), captures, ["component"])
    return materialize(resolved.select("id", "capture_id"), "capture-ids")


def _assign_parts(members: DataFrame, part_records: int) -> DataFrame:
    n_parts = F.ceil(F.count("*") / part_records)
    oversized_captures = (
        members.groupBy("capture_id")
        .agg(n_parts.alias("n_parts"))
        .filter("n_parts > 1")
    )
    part = F.coalesce(F.pmod(F.xxhash64("id"), "n_parts"), F.lit(0)).cast("int")
    joined = skew_join(
        members,
        materialize(oversized_captures, "crowded-captures"),
        ["capture_id"],
        "left",
    )
    return joined.select("id", "capture_id", part.alias("part"))
