"""Connected components by alternating large-star and small-star operations.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm never
increases the edge count, collapses a path in a logarithmic number of iterations, and reduces each
neighbourhood with an aggregate, so a huge component or high-degree node doesn't overload one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from settlekit.operators.skew import lookup
from settlekit.storage.scratch import interim_storage, materialize


def link_to_group_min(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Build edges from each member to its group's minimum member, avoiding an edge per pair."""
    roots = memberships.groupBy(group_col).agg(F.min(member_col).alias("root"))
    edges = lookup(memberships, roots, group_col, "inner").select(
        col(member_col).alias("node"), "root"
    )
    return edges.filter(col("node") != col("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's minimum neighbour, if the root has a smaller one."""
    next_hops = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, next_hops, "root").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        lookup(edges, _min_neighbours(edges), "node", "inner")
        .select(source_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is either a root or a leaf with exactly one root."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "end"))
    is_unresolved = (count("*") > 1) & (F.min("is_root") == 0)
    return (
        endpoints.groupBy("end")
        .agg(is_unresolved.alias("is_tangled"))
        .filter("is_tangled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its connected component.

    Input edges must point from a `node` to a smaller `root`. The minimum node itself gets no row.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        with interim_storage(edges.sparkSession) as store:
            edges = materialize(_large_star(store(_small_star(edges))))
    return edges
