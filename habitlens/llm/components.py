"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from habitlens.plans.staging import materialize_lookup, materialize


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``.

    ``edges`` is a materialized edge list with columns ``node`` and ``other``. Each node takes the
    minimum of itself and its neighbours as its parent, and the contracted graph is solved
    recursively. The node ordering changes every two levels, so a chain shrinks by a constant factor
    regardless of its numbering. High-degree nodes are only aggregated or joined on; their
    neighbours are never collected in a single task.
    """
    endpoints = array("node", "other")
    neighbours = edges.select(explode(endpoints).alias("node"), endpoints.alias("ends"))
    neighbours = neighbours.select("node", explode("ends").alias("other"))
    sort_key = col("other") if depth < 2 else xxhash64(lit(depth // 2), "other")
    parents = materialize_lookup(
        neighbours.groupBy("node").agg(min_by("other", sort_key).alias("component"))
    )
    parent_edges = map_nodes_to_components(
        map_nodes_to_components(edges, "node", parents), "other", parents
    )
    contracted_edges = materialize(
        parent_edges.filter(col("node") != col("other")).distinct()
    )
    if contracted_edges.isEmpty():
        return parents
    return materialize_lookup(
        map_nodes_to_components(
            parents, "component", connected_components(contracted_edges, depth + 1)
        )
    )


def map_nodes_to_components(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Replace the node IDs in ``node_col`` with component IDs, leaving unmatched nodes as is."""
    lookup = components.select(
        col("node").alias(node_col), col("component").alias("renamed")
    )
    mapped = df.join(lookup, node_col, "left").withColumn(
        node_col, coalesce("renamed", node_col)
    )
    return mapped.select(*df.columns)
