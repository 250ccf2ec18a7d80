"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barwright.plans.joins import lookup_join
from barwright.plans.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` is a materialized table with ``left`` and ``right`` columns. The iteration count is
    logarithmic in the component size, and no task ever holds a node's entire neighbourhood.
    """
    edges = (
        edges.selectExpr("greatest(left, right) as node", "least(left, right) as root")
        .where("node != root")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.selectExpr("root as node", "node as root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one neighbour."""
    not_converged = expr("count(*) > 1 and bool_or(root < node)").alias("unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(not_converged)
        .where("unsettled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    new_edges = lookup_join(edges, min_neighbours, "root").selectExpr(
        "node", "coalesce(smallest, root) as root"
    )
    return materialize(new_edges.distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    new_edges = lookup_join(edges, min_neighbours, "node").selectExpr(
        "if(root = smallest, node, root) as node", "smallest as root"
    )
    return materialize(new_edges.distinct())
