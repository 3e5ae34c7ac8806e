"""Connected components for graphs of any size and diameter, using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations grows logarithmically with component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viatica.llm.frames import runs_to_storage
from viatica.operators.joins import skew_join
from viatica.scratch import materialize


@runs_to_storage
def label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    ``nodes`` has a unique ``node`` column, and ``links`` is a two-column edge list of those values.
    Edges are undirected, and duplicates and self-loops are allowed.
    """
    with_roots = nodes.join(find_roots(links), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    labels = with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return skew_join(with_roots, labels, ["root"]).drop("root")


def find_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the edge list to its ``root``, the minimum node in its component."""
    links = links.toDF("a", "b").filter("a != b")
    edges = materialize(
        links.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return skew_join(edges, min_roots, ["root"], "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_edges = skew_join(edges, min_roots, ["node"]).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
    return new_edges.distinct()
