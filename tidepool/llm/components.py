"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import written


def _contract(pairs: DataFrame) -> DataFrame:
    """Hang every ``b`` below the smallest node known for its ``a`` (``a`` itself included)."""
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return pairs.join(least, "a")


def all_stars(links: DataFrame) -> bool:
    """Whether each ``a`` hangs below one ``b`` only, which hangs below nothing."""
    chained = links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi").select("a")
    shared = links.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a")
    return chained.unionByName(shared).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that a link names.

    ``links`` has columns ``a`` and ``b``, in any order and with repeats.  Each round hangs the larger
    neighbours of a node below its smallest one, then does the same with the smaller ones, until only
    stars are left.  The number of links never grows, and no component meets in one task.
    """
    stars = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    number = 0
    while not all_stars(stars):
        number += 1
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _contract(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        small = _contract(large.where("a != b"))
        stars = written(small.select(F.col("b").alias("a"), F.col("root").alias("b"))
                        .unionByName(small.select("a", F.col("root").alias("b"))).where("a != b").distinct(), f"stars-{number}")
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
