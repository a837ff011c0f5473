"""Find connected components by alternating large-star and small-star contractions.

Based on Kiveris et al., "Connected components in MapReduce and beyond" (2014). A path of n edges converges in about
log n iterations, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hazegrid.operators.salting import with_group_aggregates
from hazegrid.storage import snapshot


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = with_group_aggregates(
        _symmetrise_edges(edges),
        ["node"],
        "neighbour",
        F.min("neighbour").alias("smallest"),
    )
    return with_min_neighbour.filter("neighbour > node").selectExpr(
        "least(node, smallest) AS root", "neighbour AS node"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    with_min_neighbour = with_group_aggregates(
        edges, ["node"], "root", F.min("root").alias("smallest")
    )
    return with_min_neighbour.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    not_converged = "count_if(neighbour < node) > 0 AND count(*) > 1"
    return (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(expr(f"{not_converged} AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to `root`, the smallest node in its component. Roots have no row."""
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        # Use a snapshot: a checkpoint inherits the planner's size estimate, which would blow up with each iteration.
        edges = snapshot(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))
