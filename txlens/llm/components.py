"""Connected components over links between ids, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.llm.tables import even, saved


def _both(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches.

    ``links`` has columns ``a`` and ``b`` in any direction. Each turn links the larger
    neighbours of every id to the smallest one, and then the smaller ones likewise,
    until nothing changes; links never outnumber those given, and turns grow with the
    logarithm of a component's size.
    """
    current = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                  F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        # (a, b) with a > b throughout; the sums tell whether a turn changed anything
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return current.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).unionByName(
                current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = now
        both = _both(current)
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = (both.filter("b > a").join(even(least), "a")
                     .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(even(least), "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        current = saved(small, "links")
