"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected components in MapReduce and beyond" (SoCC 2014). The steps
never increase the edge count, and converge when every component is a star around its smallest node.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstone.session import materialize

NUM_SALTS = 1024


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    Edges are ``(a, b)`` pairs; self-loops are ignored. ``checkpoint`` materialises the edges between
    steps. Edges are salted, so high-degree nodes in a giant component are spread over many tasks.
    """
    edges = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")
    )
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))).distinct())
    roots = edges.select("parent").distinct().select("parent", "parent")
    return edges.union(roots).toDF("node", "component")


def salt(*columns: str) -> Column:
    """Return a hash-based salt that splits the rows of a skewed key, such as a giant component."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALTS))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each child to the smallest node among its parent and that parent's neighbours."""
    edges = edges.withColumn("salt", salt("child"))
    endpoints = edges.select(F.col("parent").alias("node"), "parent", "salt").union(
        edges.select("child", "parent", F.lit(None))
    )
    minima = _min_parent(endpoints, "node").withColumnRenamed("node", "parent")
    return edges.join(minima, ["parent", "salt"]).select(
        "child", F.col("lowest").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each child, and all its other parents, to its smallest parent."""
    edges = edges.withColumn("salt", salt("parent"))
    new_child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = edges.join(_min_parent(edges, "child"), ["child", "salt"])
    return joined.select(new_child.alias("child"), F.col("lowest").alias("parent"))


def _min_parent(df: DataFrame, node_col: str) -> DataFrame:
    """Return each node's minimum parent as ``lowest``, with one row per salt of that node."""
    return (
        df.groupBy(node_col)
        .agg(F.min("parent").alias("lowest"), F.collect_set("salt").alias("salts"))
        .select(node_col, "lowest", F.explode("salts").alias("salt"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children."""
    endpoints = edges.select("child", F.lit(True)).union(
        edges.select("parent", F.lit(False))
    )
    violates_star = F.bool_or("is_child") & (F.count("*") > 1)
    nodes = (
        endpoints.toDF("node", "is_child")
        .groupBy("node")
        .agg(violates_star.alias("tangled"))
    )
    return nodes.filter(F.col("tangled")).count() == 0
