"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from deckvision.llm.staging import Stage


def connected_components(input_edges: DataFrame, stage: Stage) -> DataFrame:
    """Return (node, root) for the edges (a, b), where root is the smallest node in the component.

    Root nodes are omitted. The number of iterations is logarithmic in the component size. Each uses
    min aggregations, which are partially aggregated before the shuffle, and joins that Spark can
    split when skewed, so a node's neighbours are never collected in a single task.
    """
    edges = input_edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    edges = stage(edges.distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = edges.join(_min_parents(edges), "node")
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, has_child)"
    )
    link_counts = endpoints.groupBy("node").agg(
        (F.sum("parents") + F.max("has_child")).alias("ties")
    )
    return link_counts.filter(col("ties") > 1).isEmpty()
