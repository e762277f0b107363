"""Connected components of a link table, in Spark rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.llm.frames import saved


def _smallest(links: DataFrame) -> DataFrame:
    """Hang every neighbour of a node that is not smaller than it on the smallest one."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")


def _compact(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them (links have a > b)."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b) that is not itself a root.

    Two star operations alternate until nothing changes; each round shrinks
    the distance to the smallest node of a component, so a chain of n nodes
    takes about log n rounds. Links stay in Spark; only a row count and a
    checksum reach the driver.
    """
    state = None
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if row == state or not row[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = row
        links = saved(_compact(_smallest(links)), "links")
