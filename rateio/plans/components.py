"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateio.plans.partitioning import skew_join
from rateio.plans.scratch import materialize


def link_to_hubs(
    members: DataFrame, node_col: str, group_keys: list[str], can_be_hub: str = "true"
) -> DataFrame:
    """Build edges (`a`, `b`) that connect each group's nodes to a single hub, avoiding pairwise edges.

    The hub is the group's smallest node that satisfies the SQL predicate `can_be_hub`. Groups without one get no edges.
    """
    hubs = (
        members.groupBy(*group_keys)
        .agg(
            F.expr(f"min(IF({can_be_hub}, {node_col}, NULL)) AS a"),
            F.expr(f"min({node_col}) < max({node_col}) AS is_shared"),
        )
        .filter("is_shared AND a IS NOT NULL")
    )
    return skew_join(members, hubs, group_keys).selectExpr("a", f"{node_col} AS b")


def with_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add `component`, the ID of each node's connected component in the graph defined by `edges` (`a`, `b`).

    Each iteration maps every node to a leader, the lowest-ranked of itself and its neighbours, and rewrites the edges
    to connect the leaders. The first iteration ranks by node ID, which collapses hubs immediately. Later ones rank by a
    reseeded hash, which shrinks any graph geometrically, so the iteration count is logarithmic regardless of diameter.
    """
    leader_mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        rank_sql = (
            f"xxhash64({len(leader_mappings)}, other)" if leader_mappings else "0"
        )
        leaders = materialize(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
            .groupBy("node")
            .agg(F.expr(f"min(struct({rank_sql}, other)).other AS leader")),
            "leaders",
        )
        leader_mappings.append(leaders)
        edges = _deduplicate_edges(
            _replace_with_leader(
                _replace_with_leader(edges, "a", leaders), "b", leaders
            )
        )

    labelled_nodes = nodes.withColumn("component", F.col(node_col))
    if not leader_mappings:
        return labelled_nodes
    final_mapping = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        final_mapping = _replace_with_leader(mapping, "leader", final_mapping)
    return _replace_with_leader(
        labelled_nodes, "component", materialize(final_mapping, "components")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "links",
    )


def _replace_with_leader(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its leader, if it has one."""
    lookup = leaders.selectExpr(f"node AS {node_col}", "leader AS _leader")
    joined = skew_join(df, lookup, [node_col], "left")
    return joined.withColumn(node_col, F.expr(f"coalesce(_leader, {node_col})")).drop(
        "_leader"
    )
