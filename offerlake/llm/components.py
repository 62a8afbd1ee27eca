"""Connected components of a link table of any size and degree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.tables import written


def _toward_least(links: DataFrame) -> DataFrame:
    """Re-link every node's greater neighbours to the least node it knows, then its lesser ones.

    Both steps keep the components and at least halve the distance to a component's least node in
    most graphs. Minima are combined before the shuffle, so a hub costs one row for each task.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b), except each component's least node.

    ``component`` is the least node reachable. Links may repeat, run either way and join a node to
    itself; nodes may be of any type that Spark orders.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b")
    links = written(links.distinct(), "components")
    before = None
    while True:
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        links = written(_toward_least(links), "components")
