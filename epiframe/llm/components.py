"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.tables import written


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """For each node its links and the smallest node among itself and its neighbours."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return links.join(least, "a")


def _unsettled(star: DataFrame) -> int:
    """Nodes that hang onto several others, or onto one and also hold others."""
    ends = (star.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
            .unionByName(star.select(F.col("b").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))))
    return (ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
            .where("hangs > 1 or hangs = 1 and holds = 1").count())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    Alternates two steps that hang nodes onto smaller ones until each component
    is a star around its smallest node, which takes about as many rounds as
    the logarithm of the longest path.  Every round is written as a table, and
    only a count of it reaches the driver.
    """
    star = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "components")
    while _unsettled(star):
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a != b"))
        near = _smallest_neighbour(large)
        star = written(near.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionByName(near.select("a", F.col("least").alias("b")))
                       .where("a != b").distinct(), "components")
    return (star.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
