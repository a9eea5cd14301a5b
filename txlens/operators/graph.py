"""Connected components of the wallet graph.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
grouped minimum and a join, and the number of rounds grows with the log of
the component size rather than with its diameter. Every round's edge table
is checkpointed into the shared checkpoint folder, so lineage stays short
and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.functions.skew import dealt


def _sym(edges: DataFrame) -> DataFrame:
    return (edges.select("u", "v")
                 .unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
                 .filter(F.col("u") != F.col("v")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the minimum of u's neighbourhood."""
    both = _sym(edges)
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.join(dealt(mins), "u").filter(F.col("v") > F.col("u"))
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the minimum of those."""
    both = _sym(edges)
    smaller = both.filter(F.col("v") < F.col("u"))
    mins = smaller.groupBy("u").agg(F.min("v").alias("m"))
    linked = (smaller.join(dealt(mins), "u")
                     .select(F.col("v").alias("u"), F.col("m").alias("v")))
    own = mins.select("u", F.col("m").alias("v"))
    return linked.unionByName(own).filter(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) with component the smallest node id of its component.

    ``edges`` has columns ``u`` and ``v``; direction and repeats do not matter.
    """
    current = _sym(edges).checkpoint(eager=True)
    nodes = current.select(F.col("u").alias("node")).distinct()
    before, state = None, ()
    while state != before:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        # the edges' number and the sum of their hashes tell whether a round changed anything
        before, state = state, current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    labels = (_sym(current).groupBy(F.col("u").alias("node"))
                     .agg(F.least(F.min("v"), F.first("u")).alias("component")))
    return (nodes.join(labels, "node", "left")
                 .select("node", F.coalesce("component", "node").alias("component")))


def wallet_clusters(tx: DataFrame) -> DataFrame:
    """Wallets connected by transfers between two different non-zero wallet ids."""
    edges = (tx.filter((F.col("from_wallet_id") != 0) & (F.col("to_wallet_id") != 0)
                       & (F.col("from_wallet_id") != F.col("to_wallet_id")))
               .select(F.col("from_wallet_id").alias("u"), F.col("to_wallet_id").alias("v")))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comp.join(sizes, "component")
                .select(F.col("node").alias("wallet_id"), F.col("component").alias("component_id"),
                        "component_size"))
