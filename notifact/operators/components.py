"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from notifact.session import scratch_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, component) for every node connected to another in the two-column `edge_list`.

    Each component is identified by one of its nodes. In each iteration every node selects a leader from its
    neighbourhood, and the graph is contracted to the edges between leaders. This removes a constant fraction
    of the nodes, so even a long chain converges in a logarithmic number of iterations.
    """
    edges = _deduplicate_edges(edge_list)
    leader_mappings = []
    while not edges.isEmpty():
        leaders = scratch_table(_select_leaders(edges, len(leader_mappings)))
        leader_mappings.append(leaders)
        for endpoint in edges.columns:
            edges = (
                edges.join(leaders.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges = _deduplicate_edges(edges)

    components = edges.limit(0).toDF("node", "component")
    for leaders in reversed(leader_mappings):
        joined = leaders.join(components.toDF("leader", "component"), "leader", "left")
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical_edges = edges.toDF("a", "b").select(
        least("a", "b").alias("low"), greatest("a", "b").alias("high")
    )
    return scratch_table(canonical_edges.filter(col("low") < col("high")).distinct())


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select the neighbour with the lowest hash as each node's leader.

    On even iterations a node may also select itself. If that were never allowed, a pair of nodes would swap
    labels forever. If it were always allowed, a dense cluster, such as the many typos of one name, would
    only halve on each iteration.
    """

    def build_sort_key(column_name: str) -> Column:
        return struct(
            xxhash64(lit(iteration), column_name).alias("hash"),
            col(column_name).alias("holder"),
        )

    candidate = (
        build_sort_key("neighbour")
        if iteration % 2
        else least(build_sort_key("node"), build_sort_key("neighbour"))
    )
    bidirectional_edges = edges.selectExpr(
        "stack(2, low, high, high, low) AS (node, neighbour)"
    )
    return bidirectional_edges.groupBy("node").agg(
        F.min(candidate)["holder"].alias("leader")
    )
