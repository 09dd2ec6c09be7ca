"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.llm.stored import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links(a, b)``, the smallest node that it is connected to: ``node, component``.

    Alternates two steps that keep what is connected connected: every node
    hands its larger neighbours to its smallest one, then all its smaller
    neighbours.  Each pass at least halves the paths, and the links end as
    stars around the smallest nodes.  Each step is one shuffle and one window
    over a node's links, which spills if they are very many.  Each pass is
    written to shared storage.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    smallest = F.min("b").over(Window.partitionBy("a"))
    before, state = None, _state(links)
    while state != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.withColumn("m", F.least("a", smallest)).where("b > a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")))
        # Shuffled by node, equal links meet in one task and need no shuffle of their own.
        smaller = larger.repartition("a").distinct().withColumn("m", smallest)
        # The smallest neighbour's own row becomes the node's link to it.
        links = stored(smaller.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                      F.col("m").alias("b")), "links")
        before, state = state, _state(links)
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
