"""Connected components of a graph too large for one machine.

Alternating star steps: every node passes its smallest neighbour to its
larger neighbours, then to its smaller ones, until each component is a star
around its smallest node.  Only sums of the edges reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.plans.common import materialize


def star_step(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (a > b) after each node has handed its smallest neighbour to its larger or smaller neighbours."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m")).select("of", F.least("of", "m").alias("m"))
    beside = edges.join(least, F.col("a") == F.col("of")).where(F.col("b") > F.col("a" if larger else "m"))
    handed = beside.select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (handed if larger else handed.unionByName(least.select(F.col("of").alias("a"), F.col("m").alias("b")))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node of the edges (a, b) that is not itself the smallest."""
    spark = edges.sparkSession
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(spark, edges, "component_edges")
    summary = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = summary(edges)
    while before[0]:
        edges = materialize(spark, star_step(star_step(edges, larger=True), larger=False), "component_edges")
        now = summary(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
