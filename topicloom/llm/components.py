"""Connected components using alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Minima are computed with map-side partial aggregation and propagated by joins, whose skewed partitions adaptive query
execution splits. No task holds all of a node's neighbours, even if that node is adjacent to a third of the graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from topicloom.llm.tables import store


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``input_edges`` has two columns of node ids. Converges in O(log^2 n) iterations for n nodes.
    """
    pairs = input_edges.toDF("a", "b").filter(col("a") != col("b"))
    edges = store(
        pairs.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("root")
        ).distinct(),
        "edges",
    )
    while not _is_star_forest(edges):
        edges = store(
            _small_star(store(_large_star(edges), "edges")).distinct(), "edges"
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = edges.join(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "node"
    )
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(source_node.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    nodes = edges.select(posexplode(array("root", "node")).alias("has_root", "id"))
    return (
        nodes.groupBy("id")
        .agg(((F.max("has_root") == 1) & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
