"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.llm.tables import settled


def _least(links: DataFrame) -> DataFrame:
    """Every link with the smallest node that its first node is linked to."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a").withColumn("least", F.least("a", "least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node
    of ``links`` (``a``, ``b``).

    Links are turned towards smaller nodes, by turns over larger and over
    smaller neighbours, until each node but the roots has one link, to its root.
    The number of turns follows the logarithm of the longest path."""
    links = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _least(large)
        turned = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b")))
        links = settled(turned.where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
