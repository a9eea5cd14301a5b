"""Money trails, spreading risk and wallet graphs over transfers between wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.functions.skew import dealt
from txlens.operators.numbering import numbered

VOLUME = T.DecimalType(28, 2)


def trace_flagged_funds(tx: DataFrame) -> DataFrame:
    """Wallets that money from flagged transfers may have reached, directly or through others.

    A transfer is tainted if it is flagged, or if its sender received a tainted one strictly
    earlier. For that only the time of a wallet's first tainted arrival counts. Each turn
    follows the transfers of just those wallets whose first arrival moved, until none does;
    arrivals are combined before they are shuffled, so a busy wallet is not one task's work.

    One row per wallet: ``first_tainted_at``, ``tainted_transfers``, ``tainted_volume`` and
    ``direct`` (at least one of these transfers is itself flagged).
    """
    transfers = tx.filter("from_wallet_id <> 0 and to_wallet_id <> 0 and from_wallet_id <> to_wallet_id "
                          "and created_at is not null").select(
        F.col("from_wallet_id").alias("sender"), F.col("to_wallet_id").alias("wallet_id"),
        "created_at", "usd_amount", (F.col("is_flagged") == 1).alias("flagged")).checkpoint(eager=True)

    def following(arrived: DataFrame, how: str = "inner") -> DataFrame:
        first = arrived.select(F.col("wallet_id").alias("sender"), "first")
        return transfers.join(dealt(first), "sender", how)

    earliest = F.min("created_at").alias("first")
    reached = transfers.filter("flagged").groupBy("wallet_id").agg(earliest).checkpoint(eager=True)
    moved = reached
    while not moved.isEmpty():
        arrivals = following(moved).filter("created_at > first").groupBy("wallet_id").agg(earliest)
        known = reached.select("wallet_id", F.col("first").alias("known"))
        moved = (arrivals.join(known, "wallet_id", "left").filter("known is null or first < known")
                         .select("wallet_id", "first").checkpoint(eager=True))
        reached = reached.unionByName(moved).groupBy("wallet_id").agg(
            F.min("first").alias("first")).checkpoint(eager=True)
    return (following(reached, "left").filter("flagged or created_at > first")
            .groupBy("wallet_id").agg(
                F.min("created_at").alias("first_tainted_at"), F.count("*").alias("tainted_transfers"),
                F.sum("usd_amount").cast(VOLUME).alias("tainted_volume"), F.max("flagged").alias("direct")))


def spread_wallet_risk(tx: DataFrame, passed_on: float = 0.5, tolerance: float = 1e-7) -> DataFrame:
    """Each wallet's own risk, and its risk with what its payers pass on to it.

    ``own_risk`` is the flagged share of the transactions a wallet sent. A sender passes the
    part ``passed_on`` of its risk to the wallets it paid, in proportion to the amounts; this
    holds for all wallets at once, cycles included.

    Risk travels as in the push method for personalised PageRank (Andersen, Chung and Lang,
    2006): each turn, wallets hand on what arrived since they last did. A wallet waits while
    that is less than ``tolerance`` of its risk, so the error is relative to each wallet's own
    value, also far from any flagged transfer: about ``tolerance`` times the transfers between.
    """
    ends = F.array(F.struct(F.col("from_wallet_id").alias("wallet_id"), F.col("is_flagged").alias("flagged")),
                   F.struct(F.col("to_wallet_id").alias("wallet_id"), F.lit(None).cast("int").alias("flagged")))
    own = (tx.select(F.inline(ends)).filter("wallet_id <> 0").groupBy("wallet_id")
             .agg(F.coalesce(F.avg("flagged"), F.lit(0.0)).alias("own_risk")))
    paid = (tx.filter("from_wallet_id <> 0 and to_wallet_id <> 0 and from_wallet_id <> to_wallet_id and usd_amount > 0")
              .groupBy(F.col("from_wallet_id").alias("sender"), F.col("to_wallet_id").alias("wallet_id"))
              .agg(F.sum("usd_amount").cast("double").alias("amount")).checkpoint(eager=True))
    totals = paid.groupBy("sender").agg(F.sum("amount").alias("total"))
    shares = paid.join(dealt(totals), "sender").select(
        "sender", "wallet_id", (F.col("amount") / F.col("total") * passed_on).alias("share")).checkpoint(eager=True)

    due = F.col("waiting") > F.col("risk") * tolerance
    risks = own.select("wallet_id", "own_risk", F.col("own_risk").alias("risk"),
                       F.col("own_risk").alias("waiting")).checkpoint(eager=True)
    while not (moving := risks.filter(due)).isEmpty():
        arrived = (shares.join(dealt(moving.select(F.col("wallet_id").alias("sender"), "waiting")), "sender")
                         .groupBy("wallet_id").agg(F.sum(F.col("share") * F.col("waiting")).alias("arrived")))
        new = F.coalesce("arrived", F.lit(0.0))
        risks = risks.join(arrived, "wallet_id", "left").select(
            "wallet_id", "own_risk", (F.col("risk") + new).alias("risk"),
            (F.when(due, 0.0).otherwise(F.col("waiting")) + new).alias("waiting")).checkpoint(eager=True)
    return risks.drop("waiting")


def wallet_graph(tx: DataFrame, wallets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The transfer graph as (nodes, edges), for graph models.

    Nodes are all wallets in ``wallets`` or on a transfer, numbered from 0 without gaps.
    An edge sums up all transfers from one wallet to another, or to itself.
    """
    transfers = tx.filter("from_wallet_id <> 0 and to_wallet_id <> 0")
    edges = transfers.groupBy("from_wallet_id", "to_wallet_id").agg(
        F.count("*").alias("tx_count"), F.sum("usd_amount").cast(VOLUME).alias("total_volume"),
        F.sum("is_flagged").alias("flagged_count")).checkpoint(eager=True)
    ids = (wallets.select("wallet_id").unionByName(edges.select(F.col("from_wallet_id").alias("wallet_id")))
                  .unionByName(edges.select(F.col("to_wallet_id").alias("wallet_id"))).distinct())
    nodes = numbered(ids, ["wallet_id"], "node").join(
        wallets.select("wallet_id", "wallet_type", "currency", "balance", "is_active"), "wallet_id", "left")
    for side in ("from", "to"):
        number = nodes.select(F.col("wallet_id").alias(f"{side}_wallet_id"), F.col("node").alias(f"{side}_node"))
        edges = edges.join(dealt(number), f"{side}_wallet_id")
    return nodes.select("node", "wallet_id", "wallet_type", "currency", "balance", "is_active"), edges.select(
        "from_wallet_id", "to_wallet_id", "from_node", "to_node", "tx_count", "total_volume", "flagged_count")
