"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them: those above the node (``upward``)
    or the node and those below it. The minimum is aggregated before the shuffle and joined back,
    so a node with very many neighbours is never gathered in one place."""
    if upward:
        around = edges.union(edges.select("b", "a")).toDF("node", "other")
    else:
        around = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    lowest = around.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
    joined = around.join(lowest, "node")
    if upward:
        linked = joined.filter("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        linked = joined.select(F.col("other").alias("a"), F.col("low").alias("b")).union(lowest.select("node", "low"))
    return linked.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) of the component of every ``node`` that has an edge.

    ``edges`` has two bigint columns ``a`` and ``b``. Alternating large-star and small-star steps
    turn every component into a star around its smallest node in a logarithmic number of steps;
    each step's edges are written to the shared folder, so lost executors cost no earlier step.
    """
    spark = edges.sparkSession
    now = materialize(spark, edges.toDF("a", "b").filter("a <> b").distinct(), "components")
    state = None
    while True:
        now = materialize(spark, _stars(_stars(now, True), False), "components")
        seen = tuple(now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if seen == state:
            roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(now.select("b", "b").distinct())
        state = seen
