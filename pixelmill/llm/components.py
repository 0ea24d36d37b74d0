"""Connected components via alternating large-star/small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, inline, least, struct

from pixelmill.operators.skew import with_group_aggregates
from pixelmill.runtime import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each connected `node` to `root`, the smallest node in its component. Roots are omitted.

    `raw_edges` has two columns of the same orderable type. Self-loops, duplicate edges and edges
    with a null endpoint are ignored. The number of iterations is logarithmic in component size,
    and each iteration is checkpointed.
    """
    src, dst = map(col, raw_edges.columns)
    edges = raw_edges.filter(src != dst).select(greatest(src, dst), least(src, dst))
    edges = materialize(edges.toDF("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(_large_star_step(edges)))
    return edges


def _explode_edges(*pairs: tuple[str, str]) -> Column:
    edges = (
        struct(col(node).alias("node"), col(root).alias("root")) for node, root in pairs
    )
    return inline(array(*edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(_explode_edges(("node", "root"), ("root", "node")))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], ["root"], lowest=(F.min, "root"))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("root") > col("node")
    )
    return larger_neighbours.select(
        col("root").alias("node"), least("node", "lowest").alias("root")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    new_edges = _with_min_neighbour(edges).select(
        _explode_edges(("node", "lowest"), ("root", "lowest"))
    )
    return new_edges.filter(col("node") != col("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    is_unconverged = (F.min("root") < col("node")) & (count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(is_unconverged.alias("unsettled"))
    )
    return nodes.filter("unsettled").count() == 0
